WITH
-- include batches
numbered AS (SELECT *, try_cast(doc ->> 'comment_id' AS DECIMAL(38, 18)) AS given_id FROM arrived_timed)
SELECT batch_id, row_no,
       coalesce(CASE WHEN given_id = floor(given_id) THEN try_cast(given_id AS BIGINT) END, 0) AS comment_id,
       coalesce(doc ->> 'text_original', '') AS text_original,
       coalesce(doc ->> 'text_clean', '') AS text_clean,
       coalesce(doc ->> 'prediction', '') AS prediction,
       coalesce(try_cast(doc ->> 'confidence' AS DOUBLE), 0) AS confidence,
       try_cast(doc ->> '/probabilities/positivo' AS DOUBLE) AS p_positivo,
       try_cast(doc ->> '/probabilities/negativo' AS DOUBLE) AS p_negativo,
       try_cast(doc ->> '/probabilities/neutral' AS DOUBLE) AS p_neutral,
       written_at AS ingested_at,
       coalesce(doc ->> 'model_version', '') AS model_version
FROM numbered
