WITH
checked AS (
    SELECT id, texto AS text, ingested_at,
           CASE WHEN lower(sentimiento) IN ('positivo', 'negativo', 'neutral') THEN lower(sentimiento) END AS label
    FROM bronze_comments
),
-- include timed rows=checked
-- include cleaned rows=checked_timed
verdicts AS (
    SELECT *, label IS NOT NULL AS label_ok, coalesce(text_clean != '', false) AS text_ok
    FROM checked_timed_cleaned
)
SELECT id, label, label_ok, text_ok, label_ok AND text_ok AS accepted, written_at::DATE::VARCHAR AS fecha
FROM verdicts
