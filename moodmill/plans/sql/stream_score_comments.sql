WITH
-- include scored_feed
records AS (SELECT id, text_clean, model_scores.* EXCLUDE (id) FROM lines_cleaned JOIN model_scores USING (id))
SELECT id AS comment_id, text AS text_original, text_clean, prediction, confidence,
       p_positivo, p_negativo, p_neutral, event_at AS ingested_at, 'v1.0.0' AS model_version
FROM deliveries JOIN records USING (id)
