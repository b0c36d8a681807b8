WITH
-- include bronze
-- include terms rows=comments
train AS (SELECT * FROM labelled WHERE id % 5 != 0),
test AS (SELECT * FROM labelled WHERE id % 5 = 0),
-- include model name=model train=train terms=comments_terms smoothing=1
-- include scores name=model rows=test terms=comments_terms
outcomes AS (
    SELECT label AS truth, prediction, unnest(['positivo', 'negativo', 'neutral']) AS class
    FROM test JOIN model_scores USING (id)
)
SELECT class AS label,
       count(*) FILTER (truth = class) AS n_test,
       count(*) FILTER (truth = class AND prediction = 'positivo') AS as_positivo,
       count(*) FILTER (truth = class AND prediction = 'negativo') AS as_negativo,
       count(*) FILTER (truth = class AND prediction = 'neutral') AS as_neutral,
       coalesce(avg((truth = class)::INTEGER) FILTER (prediction = class), 0) AS class_precision,
       coalesce(avg((prediction = class)::INTEGER) FILTER (truth = class), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
FROM outcomes
GROUP BY class
