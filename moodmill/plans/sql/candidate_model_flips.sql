WITH
-- include full_model
texts AS (SELECT storage_id AS id, text_original AS text FROM predictions WHERE text_original IS NOT NULL),
-- include terms rows=texts
-- include scores name=model rows=texts terms=texts_terms
fresh AS (SELECT id AS storage_id, prediction AS new_prediction, confidence AS new_confidence FROM model_scores)
SELECT coalesce(model_version, '') AS model_version, coalesce(prediction, '') AS old_prediction, new_prediction,
       count(*) AS n_docs, avg(new_confidence) AS mean_new_confidence
FROM predictions JOIN fresh USING (storage_id)
GROUP BY ALL
