WITH
-- include full_model
exported AS (SELECT label, bucket, label_idx, idf, log_prior, log_likelihood FROM model_weights)
SELECT * FROM exported
