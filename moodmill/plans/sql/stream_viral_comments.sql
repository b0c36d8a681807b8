WITH
-- include feed
-- include cleaned rows=lines
paused AS (
    SELECT text_clean, arrived_at,
           arrived_at > lag(arrived_at) OVER (PARTITION BY text_clean ORDER BY arrived_at) + INTERVAL 10 MINUTE
               AS starts_burst
    FROM lines_cleaned
    WHERE text_clean NOT IN ('', ' ')
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY text_clean ORDER BY arrived_at) AS burst
    FROM paused
)
SELECT text_clean, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n_lines
FROM numbered
GROUP BY text_clean, burst
HAVING n_lines >= 5
