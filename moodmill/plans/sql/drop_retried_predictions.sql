WITH
-- include documents
comparable AS (SELECT *, list_sort(map_entries(probabilities)) AS entries FROM documents)
SELECT min(storage_id) AS storage_id, comment_id, prediction, ingested_at, count(*) AS n_copies
FROM comparable
GROUP BY comment_id, text_original, text_clean, prediction, confidence, entries, ingested_at, model_version
