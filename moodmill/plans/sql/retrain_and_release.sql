WITH
-- include bronze
-- include terms rows=labelled
train AS (SELECT * FROM labelled WHERE id % 5 != 0),
test AS (SELECT * FROM labelled WHERE id % 5 = 0),
known_early AS (SELECT * FROM train WHERE written_at < '2026-03-01'),
-- include model name=early train=known_early terms=labelled_terms smoothing=1
-- include scores name=early rows=test terms=labelled_terms
-- include model name=later train=train terms=labelled_terms smoothing=1
-- include scores name=later rows=test terms=labelled_terms
outcomes AS (
    SELECT 'v1.0.0' AS part, label, prediction FROM test JOIN early_scores USING (id)
    UNION ALL
    SELECT 'v1.1.0', label, prediction FROM test JOIN later_scores USING (id)
),
-- include metrics
verdict AS (
    SELECT max(f1_score) FILTER (part = 'v1.1.0') >= greatest(0.6, max(f1_score)) AS passes FROM metrics
)
SELECT part AS model_version,
       if(part = 'v1.0.0', (SELECT count(*) FROM known_early), (SELECT count(*) FROM train)) AS train_rows,
       test_rows, accuracy, f1_score,
       (part = 'v1.1.0') = (SELECT passes FROM verdict) AS is_current
FROM metrics
