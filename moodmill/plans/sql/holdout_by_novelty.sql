WITH
-- include bronze
-- include terms rows=labelled
worded AS (
    SELECT id, label, coalesce(string_agg(token || '|', '' ORDER BY place), '') AS wording
    FROM labelled LEFT JOIN labelled_tokens USING (id)
    GROUP BY id, label
),
train AS (SELECT * FROM worded WHERE id % 5 != 0),
test AS (SELECT * FROM worded WHERE id % 5 = 0),
-- include model name=model train=train terms=labelled_terms smoothing=1
-- include scores name=model rows=test terms=labelled_terms
outcomes AS (
    SELECT wording NOT IN (SELECT wording FROM train) AS part, label, prediction
    FROM test JOIN model_scores USING (id)
),
-- include metrics
parts AS (SELECT part AS is_novel, test_rows, accuracy, f1_score FROM metrics)
SELECT * FROM parts
