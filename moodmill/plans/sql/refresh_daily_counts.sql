WITH
-- include documents
-- include batches
everything AS (
    SELECT day_text AS day, prediction, false AS is_new FROM documents
    UNION ALL
    SELECT coalesce(written_at::DATE::VARCHAR, ''), doc ->> 'prediction', true FROM arrived_timed
)
SELECT day, coalesce(prediction, '') AS prediction, count(*) AS n_docs, count(*) FILTER (is_new) AS n_added
FROM everything
GROUP BY ALL
