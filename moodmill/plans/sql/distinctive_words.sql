WITH
-- include content_words
counts AS (SELECT prediction, word, count(*) AS n_uses FROM content_words GROUP BY ALL),
compared AS (
    SELECT *,
           (sum(n_uses) OVER (PARTITION BY word) - n_uses)::BIGINT AS n_other,
           sum(n_uses) OVER (PARTITION BY prediction) AS inside,
           sum(n_uses) OVER () - inside AS outside,
           count(DISTINCT word) OVER () AS n_words
    FROM counts
)
SELECT prediction,
       (row_number() OVER (PARTITION BY prediction ORDER BY (n_uses + 1) / (n_other + 1) DESC, word))::INTEGER
           AS word_rank,
       word, n_uses, n_other,
       ((n_uses + 1) / (inside + n_words)) / ((n_other + 1) / (outside + n_words)) AS lift
FROM compared
QUALIFY word_rank <= 50
