WITH
-- include full_model
-- include documents
in_range AS (SELECT * FROM comments WHERE written_at::DATE BETWEEN '2026-04-01' AND '2026-04-07'),
-- include scores name=model rows=in_range terms=comments_terms
store AS (
    SELECT day_text AS day, model_version, prediction
    FROM documents
    WHERE day_text NOT BETWEEN '2026-04-01' AND '2026-04-07'
    UNION ALL
    SELECT written_at::DATE::VARCHAR, 'v1.0.0', prediction FROM in_range JOIN model_scores USING (id)
)
SELECT day, coalesce(model_version, '') AS model_version, coalesce(prediction, '') AS prediction,
       count(*) AS n_docs
FROM store
GROUP BY ALL
