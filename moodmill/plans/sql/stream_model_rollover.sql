WITH
-- include scored_feed
known_early AS (SELECT * FROM labelled WHERE written_at < '2026-05-01'),
-- include model name=early train=known_early terms=comments_terms smoothing=1
-- include scores name=early rows=lines terms=lines_terms
runs AS (SELECT id, arrived_at < '2026-05-05' AS is_early FROM deliveries)
SELECT id AS line_id, 'v1.0.0' AS model_version, prediction, confidence
FROM runs JOIN early_scores USING (id)
WHERE is_early
UNION ALL
SELECT id, 'v1.1.0', prediction, confidence FROM runs JOIN model_scores USING (id) WHERE NOT is_early
