WITH
-- include bronze
sizes AS (SELECT label, count(*) AS n_rows FROM labelled GROUP BY label)
SELECT label,
       (row_number() OVER (ORDER BY n_rows DESC, label) - 1)::INTEGER AS label_idx,
       n_rows,
       n_rows / sum(n_rows) OVER () AS share
FROM sizes
