WITH
-- include scored_feed
records AS (SELECT prediction, event_at::DATE::VARCHAR AS day FROM deliveries JOIN model_scores USING (id))
SELECT 'distribution' AS section, prediction AS item, count(*) AS n_docs FROM records GROUP BY prediction
UNION ALL
SELECT 'trend', day, count(*) FROM records GROUP BY day
