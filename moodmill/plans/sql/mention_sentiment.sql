WITH
-- include documents
found AS (SELECT storage_id, prediction, unnest(regexp_extract_all(text_original, '[@#]\w+')) AS name FROM classified),
named AS (SELECT DISTINCT storage_id, prediction, lower(name) AS mention FROM found)
SELECT mention,
       count(*) AS n_docs,
       count(*) FILTER (prediction = 'positivo') AS n_positivo,
       count(*) FILTER (prediction = 'negativo') AS n_negativo,
       count(*) FILTER (prediction = 'neutral') AS n_neutral,
       (n_positivo - n_negativo) / n_docs AS net
FROM named
GROUP BY mention
