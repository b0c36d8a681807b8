WITH
-- include feed
-- include cleaned rows=deliveries
hourly AS (SELECT *, date_trunc('hour', arrived_at) AS hour_start FROM deliveries_cleaned)
SELECT hour_start,
       count(*) AS n_rows,
       count(DISTINCT id) AS n_lines,
       count(DISTINCT id) FILTER (coalesce(text_clean, '') = '') AS n_no_text,
       count(DISTINCT id) FILTER (written_at IS NULL) AS n_no_time,
       count(DISTINCT id) FILTER (written_at < arrived_at - INTERVAL 10 MINUTE) AS n_late
FROM hourly
GROUP BY hour_start
