WITH
-- include scored_feed
windowed AS (
    SELECT prediction, time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM lines JOIN model_scores USING (id)
)
SELECT window_start, count(*) AS n_lines, count(*) FILTER (prediction = 'negativo') AS n_negativo
FROM windowed
GROUP BY window_start
HAVING n_lines >= 10 AND 2 * n_negativo > n_lines
