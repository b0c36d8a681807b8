WITH
-- include judged
cells AS (
    SELECT coalesce(model_version, '') AS model_version, label, coalesce(prediction, '') AS prediction,
           count(*) AS n_docs
    FROM judged
    GROUP BY ALL
)
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY model_version, label) AS label_share FROM cells
