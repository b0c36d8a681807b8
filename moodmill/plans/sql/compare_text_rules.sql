WITH
-- include bronze
train AS (SELECT * FROM labelled WHERE id % 5 != 0),
test AS (SELECT * FROM labelled WHERE id % 5 = 0),
-- strip_accents stops at a NUL character, which cleaning deletes anyway.
folded AS (SELECT id, strip_accents(replace(text, chr(0), '')) AS text FROM labelled),
whole AS (SELECT id, text FROM labelled),
no_words AS (SELECT * FROM stop_words WHERE false),
-- include terms rows=labelled
-- include terms rows=folded
-- include cleaned rows=whole
-- include tokens rows=whole stop=no_words
-- include hashes rows=whole
-- include model name=standard train=train terms=labelled_terms smoothing=1
-- include model name=folding train=train terms=folded_terms smoothing=1
-- include model name=keeping train=train terms=whole_terms smoothing=1
-- include scores name=standard rows=test terms=labelled_terms
-- include scores name=folding rows=test terms=folded_terms
-- include scores name=keeping rows=test terms=whole_terms
outcomes AS (
    SELECT 'standard' AS part, label, prediction FROM test JOIN standard_scores USING (id)
    UNION ALL SELECT 'fold_accents', label, prediction FROM test JOIN folding_scores USING (id)
    UNION ALL SELECT 'keep_stop_words', label, prediction FROM test JOIN keeping_scores USING (id)
),
-- include metrics
variants AS (SELECT part AS variant, test_rows, accuracy, f1_score FROM metrics)
SELECT * FROM variants
