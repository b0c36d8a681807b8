-- The area follows from the members' rank sum, as in the Mann-Whitney test.
WITH
-- include judged
per_class AS (
    SELECT coalesce(model_version, '') AS model_version, label AS truth, probabilities,
           unnest(['positivo', 'negativo', 'neutral']) AS scored_class
    FROM judged
),
scores AS (
    SELECT model_version, scored_class AS label, truth = scored_class AS is_member, probabilities[scored_class] AS score
    FROM per_class
    WHERE score BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scores
    WINDOW by_score AS (PARTITION BY model_version, label ORDER BY score)
)
SELECT model_version, label,
       count(*) FILTER (is_member) AS n_members,
       count(*) FILTER (NOT is_member) AS n_others,
       (sum(mean_rank) FILTER (is_member) - n_members * (n_members + 1) / 2) / nullif(n_members * n_others, 0) AS auc
FROM ranked
GROUP BY model_version, label
