WITH
-- include bronze
-- include feed
-- include terms rows=labelled
-- include terms rows=lines
marked AS (
    SELECT id, arrived_at::DATE AS day, token, token IN (SELECT token FROM labelled_tokens) AS is_known
    FROM lines LEFT JOIN lines_tokens USING (id)
)
SELECT day,
       count(DISTINCT id) AS n_lines,
       count(token) AS n_tokens,
       count(token) FILTER (NOT is_known) AS n_unseen,
       count(DISTINCT token) FILTER (NOT is_known) AS n_new_words,
       n_lines - count(DISTINCT id) FILTER (is_known) AS n_blind_lines,
       n_unseen / nullif(n_tokens, 0) AS unseen_rate
FROM marked
GROUP BY day
