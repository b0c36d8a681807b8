WITH
-- include judged
outcomes AS (SELECT coalesce(model_version, '') AS part, label, prediction FROM judged),
-- include metrics
versions AS (SELECT part AS model_version, test_rows AS n_judged, accuracy, f1_score FROM metrics)
SELECT * FROM versions
