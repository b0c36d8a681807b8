WITH
-- include documents
timed AS (SELECT *, replace(strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso FROM documents)
SELECT storage_id AS id,
       coalesce(comment_id, 0) AS comment_id,
       coalesce(text_original, '') AS text_original,
       coalesce(text_clean, '') AS text_clean,
       coalesce(prediction, '') AS prediction,
       coalesce(confidence, 0) AS confidence,
       coalesce(cardinality(probabilities), 0)::INTEGER AS n_probabilities,
       probabilities['positivo'] AS p_positivo,
       probabilities['negativo'] AS p_negativo,
       probabilities['neutral'] AS p_neutral,
       iso AS ingested_at,
       coalesce(model_version, '') AS model_version
FROM timed
