WITH
-- include bronze
-- include terms rows=comments
kept AS (
    SELECT id, count(*) AS n_kept, string_agg(token, '|' ORDER BY place) AS tokens_kept
    FROM comments_tokens
    GROUP BY id
)
SELECT id,
       len(all_tokens)::INTEGER AS n_tokens,
       coalesce(n_kept, 0)::INTEGER AS n_kept,
       coalesce(tokens_kept, '') AS tokens_kept
FROM comments_split LEFT JOIN kept USING (id)
