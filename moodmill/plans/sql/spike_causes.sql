WITH
-- include content_words
-- include spikes
uses AS (SELECT day, word, count(*) AS n_uses FROM content_words WHERE prediction = 'negativo' GROUP BY ALL),
compared AS (
    SELECT *,
           (SELECT coalesce(sum(n_uses), 0)
            FROM uses AS earlier
            WHERE earlier.word = uses.word AND earlier.day BETWEEN uses.day - 7 AND uses.day - 1) AS n_before
    FROM uses
    WHERE day IN (SELECT day FROM spikes WHERE is_spike)
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY 7 * n_uses - n_before DESC, word))::INTEGER AS word_rank,
       word, n_uses, n_before / 7 AS usual_uses
FROM compared
WHERE 7 * n_uses > n_before
QUALIFY word_rank <= 10
