-- spikes: each day of classified, with its negative share tested against that of the seven days before.
day_counts AS (
    SELECT day, count(*) AS n_docs, count(*) FILTER (prediction = 'negativo') AS n_negativo
    FROM classified
    WHERE day IS NOT NULL
    GROUP BY day
),
baselines AS (
    SELECT *,
           (SELECT sum(n_negativo) / sum(n_docs)
            FROM day_counts AS earlier
            WHERE earlier.day BETWEEN day_counts.day - 7 AND day_counts.day - 1) AS baseline
    FROM day_counts
),
spikes AS (
    SELECT *,
           (n_negativo / n_docs - baseline) / nullif(sqrt(baseline * (1 - baseline) / n_docs), 0) AS z,
           coalesce(z > 3, false) AS is_spike
    FROM baselines
),
