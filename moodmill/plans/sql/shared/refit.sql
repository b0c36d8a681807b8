-- The model ${name}: fitted on the labelled comments and the lines that the model ${after} was confident of.
${name}_rows AS MATERIALIZED (
    SELECT id, label FROM known UNION ALL SELECT id, prediction FROM ${after}_scores WHERE confidence >= 0.9
),
-- include model name=${name} train=${name}_rows terms=texts_terms smoothing=1
-- include scores name=${name} rows=unlabelled terms=texts_terms
