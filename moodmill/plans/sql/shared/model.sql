-- ${name}_classes, ${name}_idf and ${name}_weights: naive Bayes fitted on the rows of ${train}.
${name}_cells AS MATERIALIZED (
    SELECT label, bucket, sum(tf) AS n_terms, count(*) AS n_rows
    FROM ${train} JOIN ${terms} USING (id)
    GROUP BY ALL
),
${name}_classes AS MATERIALIZED (
    SELECT label,
           (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_idx,
           ln((count(*) + ${smoothing}) / sum(count(*) + ${smoothing}) OVER ()) AS log_prior
    FROM ${train}
    GROUP BY label
),
${name}_idf AS MATERIALIZED (
    SELECT bucket::INTEGER AS bucket,
           coalesce(sum(n_rows), 0)::BIGINT AS doc_freq,
           ln(((SELECT count(*) FROM ${train}) + 1) / (doc_freq + 1)) AS idf
    FROM range(16384) AS buckets(bucket) LEFT JOIN ${name}_cells USING (bucket)
    GROUP BY bucket
),
${name}_weights AS MATERIALIZED (
    SELECT label, bucket, label_idx, idf, log_prior, n_terms,
           coalesce(n_terms, 0) * idf + ${smoothing} AS mass,
           ln(mass / sum(mass) OVER (PARTITION BY label)) AS log_likelihood
    FROM (SELECT *, unnest(range(16384))::INTEGER AS bucket FROM ${name}_classes)
    JOIN ${name}_idf USING (bucket)
    LEFT JOIN ${name}_cells USING (label, bucket)
),
