WITH
-- include full_model
-- include scores name=model rows=comments terms=comments_terms
records AS (SELECT * FROM comments_cleaned JOIN model_scores USING (id))
SELECT id AS comment_id, text AS text_original, text_clean, prediction, confidence,
       p_positivo, p_negativo, p_neutral, written_at AS ingested_at, 'v1.0.0' AS model_version
FROM records
