WITH
-- include documents
runs AS (SELECT *, trained_at AS ingested_at FROM training_runs),
-- include timed rows=runs
standing AS (
    SELECT * FROM runs_timed
    QUALIFY row_number() OVER (
        PARTITION BY model_version ORDER BY written_at DESC NULLS LAST, f1_score DESC, accuracy DESC) = 1
),
used AS (
    SELECT model_version, count(*) AS n_docs, max(ingested_at) AS last_at,
           avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence
    FROM documents
    WHERE model_version IS NOT NULL
    GROUP BY model_version
)
SELECT model_version, written_at AS trained_at, f1_score, accuracy, f1_score >= 0.6 AS meets_target,
       coalesce(n_docs, 0) AS n_docs, mean_confidence, last_at
FROM standing FULL JOIN used USING (model_version)
