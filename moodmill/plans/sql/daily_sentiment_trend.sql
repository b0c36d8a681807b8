WITH
-- include documents
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM classified),
counts AS (
    SELECT day,
           count(*) FILTER (prediction = 'positivo') AS n_positivo,
           count(*) FILTER (prediction = 'negativo') AS n_negativo,
           count(*) FILTER (prediction = 'neutral') AS n_neutral,
           count(prediction) AS n_docs
    FROM calendar LEFT JOIN classified USING (day)
    GROUP BY day
)
SELECT day, n_positivo, n_negativo, n_neutral,
       (n_positivo - n_negativo) / nullif(n_docs, 0) AS net,
       sum(n_positivo - n_negativo) OVER last_week / nullif(sum(n_docs) OVER last_week, 0) AS net_7d
FROM counts
WINDOW last_week AS (ORDER BY day ROWS 6 PRECEDING)
