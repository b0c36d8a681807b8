WITH
-- include full_model
-- include scores name=model rows=comments terms=comments_terms
classes AS (
    SELECT prediction, count(*) AS n_comments, avg(confidence) AS mean_confidence FROM model_scores GROUP BY ALL
)
SELECT * FROM classes
