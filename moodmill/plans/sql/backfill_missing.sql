WITH
-- include full_model
-- include scores name=model rows=comments terms=comments_terms
unscored AS (SELECT * FROM comments ANTI JOIN predictions ON comment_id = id AND text_original = text)
SELECT id AS comment_id, prediction, confidence, written_at AS ingested_at, 'v1.0.0' AS model_version
FROM unscored JOIN model_scores USING (id)
