WITH
-- include full_model
used AS (SELECT * FROM model_weights WHERE n_terms > 0)
SELECT label, bucket, log_prior, log_likelihood FROM used
