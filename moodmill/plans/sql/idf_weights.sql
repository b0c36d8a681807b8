WITH
-- include full_model
weights AS (SELECT bucket, doc_freq, idf FROM model_idf)
SELECT * FROM weights
