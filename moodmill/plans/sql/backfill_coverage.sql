WITH
-- include bronze
counted AS (
    SELECT written_at, (SELECT count(*) FROM predictions WHERE comment_id = id AND text_original = text) AS n_docs
    FROM comments
)
SELECT coalesce(written_at::DATE::VARCHAR, '') AS day,
       count(*) AS n_comments,
       count(*) FILTER (n_docs = 0) AS n_unscored,
       count(*) FILTER (n_docs > 1) AS n_scored_again,
       1 - n_unscored / n_comments AS coverage
FROM counted
GROUP BY day
