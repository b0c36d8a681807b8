WITH
-- include documents
placed AS (
    SELECT *,
           CASE WHEN day < DATE '2026-03-01' THEN DATE '2026-03-01'
                WHEN day < DATE '2026-04-08' THEN DATE '2026-04-08'
           END AS archived_by
    FROM documents
)
SELECT storage_id, if(archived_by IS NULL, 'store', 'archive') AS tier, archived_by,
       text_original, prediction, ingested_at
FROM placed
