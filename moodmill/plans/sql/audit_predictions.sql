WITH
valued AS (
    SELECT *, [probabilities['positivo'], probabilities['negativo'], probabilities['neutral']] AS shares
    FROM predictions
),
complete AS (SELECT * FROM valued WHERE list_count(shares) = 3)
SELECT storage_id, 'missing_field' AS problem
FROM predictions
WHERE comment_id IS NULL OR text_original IS NULL OR text_clean IS NULL OR prediction IS NULL
   OR confidence IS NULL OR probabilities IS NULL OR ingested_at IS NULL OR model_version IS NULL
UNION ALL
SELECT storage_id, 'unknown_class' FROM predictions WHERE prediction NOT IN ('positivo', 'negativo', 'neutral')
UNION ALL
SELECT storage_id, 'confidence_range' FROM predictions WHERE confidence NOT BETWEEN 0 AND 1
UNION ALL
SELECT storage_id, 'incomplete_probabilities' FROM valued
WHERE probabilities IS NOT NULL AND list_count(shares) < 3
UNION ALL
SELECT storage_id, 'probability_sum' FROM complete WHERE abs(shares[1] + shares[2] + shares[3] - 1) > 0.001
UNION ALL
SELECT storage_id, 'confidence_not_largest' FROM complete WHERE abs(confidence - list_max(shares)) > 0.001
UNION ALL
SELECT storage_id, 'prediction_not_likeliest' FROM complete
WHERE shares[list_position(['positivo', 'negativo', 'neutral'], prediction)] < list_max(shares)
