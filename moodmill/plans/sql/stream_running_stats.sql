WITH
-- include documents
items AS (SELECT coalesce(prediction, '') AS class, day_text FROM documents)
SELECT 'distribution' AS section, class AS item, count(*) AS n_docs FROM items GROUP BY class
UNION ALL
SELECT 'trend', day_text, count(*) FROM items GROUP BY day_text
