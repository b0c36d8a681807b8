WITH
-- include bronze
-- include feed
known AS (SELECT 'comment ' || id AS id, text, label FROM labelled),
unlabelled AS (SELECT 'line ' || id AS id, text FROM lines),
texts AS (SELECT id, text FROM known UNION ALL SELECT id, text FROM unlabelled),
-- include terms rows=texts
-- include model name=model0 train=known terms=texts_terms smoothing=1
-- include scores name=model0 rows=unlabelled terms=texts_terms
-- include refit name=model1 after=model0
-- include refit name=model2 after=model1
-- include refit name=model3 after=model2
guesses AS (
    SELECT 0 AS round_no, * FROM model0_scores
    UNION ALL SELECT 1, * FROM model1_scores
    UNION ALL SELECT 2, * FROM model2_scores
    UNION ALL SELECT 3, * FROM model3_scores
)
SELECT round_no, prediction, count(*) AS n_lines, count(*) FILTER (confidence >= 0.9) AS n_confident
FROM guesses
GROUP BY ALL
