-- metrics: per part of outcomes (part, label, prediction), the accuracy and the weighted F1.
supports AS (
    SELECT part, label, count(*) AS n_true, count(*) FILTER (label = prediction) AS n_right
    FROM outcomes
    GROUP BY ALL
),
guesses AS (SELECT part, prediction AS label, count(*) AS n_predicted FROM outcomes GROUP BY ALL),
metrics AS (
    SELECT part,
           sum(n_true)::BIGINT AS test_rows,
           sum(n_right) / sum(n_true) AS accuracy,
           sum(n_true * 2 * n_right / (n_true + coalesce(n_predicted, 0))) / sum(n_true) AS f1_score
    FROM supports LEFT JOIN guesses USING (part, label)
    GROUP BY part
),
