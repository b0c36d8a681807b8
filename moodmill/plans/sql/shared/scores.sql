-- ${name}_scores: what the model ${name} makes of each id of ${rows}. ${name}_ranking: its classes in order.
${name}_evidence AS (
    SELECT id, label, sum(tf * idf * log_likelihood) AS evidence
    FROM ${terms} SEMI JOIN ${rows} USING (id) JOIN ${name}_weights USING (bucket)
    GROUP BY ALL
),
${name}_ranking AS MATERIALIZED (
    SELECT id, label,
           log_prior + coalesce(evidence, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY id)) AS odds,
           row_number() OVER (PARTITION BY id ORDER BY score DESC, label_idx) AS place
    FROM (SELECT id, unnest(['positivo', 'negativo', 'neutral']) AS label FROM ${rows})
    JOIN ${name}_classes USING (label)
    LEFT JOIN ${name}_evidence USING (id, label)
),
${name}_scores AS MATERIALIZED (
    SELECT id,
           arg_min(label, place) AS prediction,
           1 / sum(odds) AS confidence,
           max(odds) FILTER (label = 'positivo') / sum(odds) AS p_positivo,
           max(odds) FILTER (label = 'negativo') / sum(odds) AS p_negativo,
           max(odds) FILTER (label = 'neutral') / sum(odds) AS p_neutral
    FROM ${name}_ranking
    GROUP BY id
),
