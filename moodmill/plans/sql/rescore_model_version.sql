WITH
-- include full_model
-- include documents
stale AS (
    SELECT storage_id AS id, text_original AS text
    FROM documents
    WHERE model_version = 'v0.8.0' AND text_original IS NOT NULL
),
-- include terms rows=stale
-- include scores name=model rows=stale terms=stale_terms
fresh AS (SELECT id AS storage_id, prediction, confidence, 'v1.0.0' AS model_version FROM model_scores)
SELECT storage_id, comment_id,
       coalesce(fresh.prediction, documents.prediction) AS prediction,
       coalesce(fresh.confidence, documents.confidence) AS confidence,
       ingested_at,
       coalesce(fresh.model_version, documents.model_version) AS model_version
FROM documents LEFT JOIN fresh USING (storage_id)
