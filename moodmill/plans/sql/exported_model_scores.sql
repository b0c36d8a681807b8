WITH
-- include full_model
-- include scores name=model rows=comments terms=comments_terms
verdicts AS (SELECT id, prediction, confidence FROM model_scores)
SELECT * FROM verdicts
