WITH
-- include documents
texts AS (
    SELECT trim(text_clean, ' ') AS text_clean,
           count(*) AS n_docs,
           count(*) FILTER (prediction = 'positivo') AS n_positivo,
           count(*) FILTER (prediction = 'negativo') AS n_negativo,
           count(*) FILTER (prediction = 'neutral') AS n_neutral,
           min(ingested_at) AS first_at,
           max(ingested_at) AS last_at
    FROM documents
    GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n_docs DESC, text_clean))::INTEGER AS text_rank, *
FROM texts
WHERE text_clean != '' AND n_docs >= 2
QUALIFY text_rank <= 100
