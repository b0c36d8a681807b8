WITH
-- include documents
entries AS (SELECT 'all' AS list_name, * FROM documents UNION ALL SELECT prediction, * FROM classified)
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY storage_id DESC))::INTEGER AS pos,
       storage_id,
       coalesce(text_original, '') AS text_original,
       coalesce(prediction, '') AS prediction,
       coalesce(confidence, 0) AS confidence,
       ingested_at
FROM entries
QUALIFY pos <= 50
