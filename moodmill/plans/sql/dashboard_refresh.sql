WITH
-- include documents
classes AS (SELECT coalesce(prediction, '') AS item, count(*) AS n_docs FROM documents GROUP BY item),
days AS (SELECT day_text AS item, count(*) AS n_docs FROM documents GROUP BY item)
SELECT 'distribution' AS panel, (row_number() OVER (ORDER BY n_docs DESC, item))::INTEGER AS pos, item, n_docs,
       n_docs / sum(n_docs) OVER () AS share, NULL AS text_original, NULL AS prediction, NULL AS confidence
FROM classes
UNION ALL
SELECT 'trend', (row_number() OVER (ORDER BY item))::INTEGER, item, n_docs,
       n_docs / sum(n_docs) OVER (), NULL, NULL, NULL
FROM days
UNION ALL
SELECT 'latest', (row_number() OVER (ORDER BY storage_id DESC))::INTEGER AS pos, storage_id, NULL,
       NULL, coalesce(text_original, ''), coalesce(prediction, ''), coalesce(confidence, 0)
FROM documents
QUALIFY pos <= 50
