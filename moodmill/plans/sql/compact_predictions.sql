WITH
-- include documents
sized AS (SELECT day_text, storage_id, coalesce(length(text_original), 0) AS n_chars FROM documents)
SELECT day_text AS day, count(*) AS n_docs, min(storage_id) AS first_id, max(storage_id) AS last_id,
       sum(n_chars)::BIGINT AS text_chars
FROM sized
GROUP BY day_text
