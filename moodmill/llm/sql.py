"""Brute-force DuckDB SQL reference implementations of the two near-duplicate queries, over views of the tables."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY a, b
), links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 75 * (x.n_shingles + y.n_shingles - n_shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, [coalesce(x::DOUBLE, 0) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT b, origin FROM reached JOIN links ON a = vec_id WHERE origin < b
), degrees AS (
    SELECT a AS vec_id, count(*) AS n_links FROM links GROUP BY a
)
SELECT vec_id, coalesce(any_value(n_links), 0) AS n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id
"""
