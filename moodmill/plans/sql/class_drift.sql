WITH
-- include bronze
-- include documents
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start,
           count(*) AS n_docs,
           avg((prediction = 'positivo')::INTEGER) AS share_positivo,
           avg((prediction = 'negativo')::INTEGER) AS share_negativo,
           avg((prediction = 'neutral')::INTEGER) AS share_neutral
    FROM classified
    WHERE day IS NOT NULL
    GROUP BY week_start
)
SELECT *,
       (abs(share_positivo - (SELECT avg((label = 'positivo')::INTEGER) FROM labelled))
        + abs(share_negativo - (SELECT avg((label = 'negativo')::INTEGER) FROM labelled))
        + abs(share_neutral - (SELECT avg((label = 'neutral')::INTEGER) FROM labelled))) / 2 AS drift
FROM weeks
