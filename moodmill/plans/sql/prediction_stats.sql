WITH
-- include documents
matches AS (SELECT * FROM documents WHERE day BETWEEN '2026-03-01' AND '2026-04-30')
SELECT 'distribution' AS section, coalesce(prediction, '') AS item, count(*) AS n_docs FROM matches GROUP BY item
UNION ALL
SELECT 'trend', day_text, count(*) FROM matches GROUP BY day_text
