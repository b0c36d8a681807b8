WITH
-- include content_words
counts AS (SELECT prediction, word, count(*) AS n_uses FROM content_words GROUP BY ALL)
SELECT prediction,
       (row_number() OVER (PARTITION BY prediction ORDER BY n_uses DESC, word))::INTEGER AS word_rank,
       word, n_uses
FROM counts
QUALIFY word_rank <= 50
