WITH
-- include documents
verdicts AS (
    SELECT text_original, model_version, arg_max(prediction, storage_id) AS class
    FROM classified
    WHERE text_original IS NOT NULL AND model_version IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY text_original ORDER BY regexp_extract_all(model_version, '[0-9]+')::BIGINT[], model_version
           ) AS place
    FROM verdicts
)
SELECT older.model_version AS old_version,
       newer.model_version AS new_version,
       count(*) AS n_texts,
       count(*) FILTER (older.class != newer.class) AS n_changed,
       count(*) FILTER (list_sort([older.class, newer.class]) = ['negativo', 'positivo']) AS n_reversed,
       1 - n_changed / n_texts AS agreement
FROM numbered AS older
JOIN numbered AS newer ON newer.text_original = older.text_original AND newer.place = older.place + 1
GROUP BY old_version, new_version
