WITH
-- include full_model
-- include feed
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT 'backfill' AS origin, text FROM comments UNION ALL SELECT 'stream', text FROM deliveries)
    WHERE text IS NOT NULL
),
-- include terms rows=texts
-- include scores name=model rows=texts terms=texts_terms
records AS (SELECT * FROM texts JOIN model_scores USING (id))
SELECT origin, prediction, count(*) AS n_docs, avg(confidence) AS mean_confidence FROM records GROUP BY ALL
