WITH
-- include documents
matches AS (
    SELECT *, row_number() OVER (ORDER BY storage_id DESC) - 1 AS place
    FROM documents
    WHERE prediction = 'negativo' AND day BETWEEN '2026-03-01' AND '2026-04-30'
)
SELECT (place // 100 + 1)::INTEGER AS page_no,
       (place % 100 + 1)::INTEGER AS pos,
       storage_id,
       coalesce(comment_id, 0) AS comment_id,
       coalesce(text_original, '') AS text_original,
       coalesce(text_clean, '') AS text_clean,
       prediction,
       coalesce(confidence, 0) AS confidence,
       probabilities['positivo'] AS p_positivo,
       probabilities['negativo'] AS p_negativo,
       probabilities['neutral'] AS p_neutral,
       ingested_at,
       coalesce(model_version, '') AS model_version,
       min(storage_id) OVER (PARTITION BY place // 100) AS next_cursor
FROM matches
WHERE place < 200
