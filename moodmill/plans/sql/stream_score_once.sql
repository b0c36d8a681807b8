WITH
-- include scored_feed
records AS (SELECT * FROM lines JOIN model_scores USING (id))
SELECT id AS comment_id, prediction, confidence, event_at AS ingested_at FROM records
