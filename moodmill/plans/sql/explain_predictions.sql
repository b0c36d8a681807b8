WITH
-- include full_model
-- include scores name=model rows=comments terms=comments_terms
rivals AS (
    SELECT id, max(label) FILTER (place = 1) AS prediction, max(label) FILTER (place = 2) AS runner_up
    FROM model_ranking
    GROUP BY id
),
uses AS (
    SELECT id, token, bucket, count(*) AS n FROM comments_tokens JOIN comments_hashes USING (token) GROUP BY ALL
),
candidates AS (
    SELECT id, token, n * won.idf * (won.log_likelihood - lost.log_likelihood) AS evidence
    FROM uses
    JOIN rivals USING (id)
    JOIN model_weights AS won ON won.bucket = uses.bucket AND won.label = prediction
    JOIN model_weights AS lost ON lost.bucket = uses.bucket AND lost.label = runner_up
    QUALIFY max(evidence) OVER (PARTITION BY id) - evidence <= 1e-9
)
SELECT id, prediction, runner_up, min(token) AS top_token, arg_min(evidence, token) AS evidence
FROM rivals LEFT JOIN candidates USING (id)
GROUP BY ALL
