WITH
-- include content_words
counts AS (
    SELECT date_trunc('week', day)::DATE AS week_start, prediction, word, count(*) AS n_uses
    FROM content_words
    WHERE day IS NOT NULL
    GROUP BY ALL
),
shifted AS (SELECT week_start + 7 AS week_start, prediction, word, n_uses AS n_earlier FROM counts),
compared AS (
    SELECT *, coalesce(n_earlier, 0) AS n_before FROM counts LEFT JOIN shifted USING (week_start, prediction, word)
)
SELECT week_start, prediction,
       (row_number() OVER (PARTITION BY week_start, prediction ORDER BY n_uses - n_before DESC, word))::INTEGER
           AS word_rank,
       word, n_uses, n_before
FROM compared
WHERE n_uses > n_before
QUALIFY word_rank <= 10
