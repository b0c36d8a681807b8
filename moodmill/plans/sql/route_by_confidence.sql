WITH
-- include judged
running AS (
    SELECT model_version, prediction, confidence,
           count(*) OVER from_the_top AS n_judged,
           count(*) FILTER (prediction = label) OVER from_the_top AS n_right
    FROM judged
    WHERE prediction IN ('positivo', 'negativo', 'neutral') AND confidence BETWEEN 0 AND 1
    WINDOW from_the_top AS (PARTITION BY model_version, prediction ORDER BY confidence DESC)
),
thresholds AS (
    SELECT model_version, prediction, min(confidence) AS least_confidence
    FROM running
    WHERE n_judged >= 20 AND 10 * n_right >= 9 * n_judged
    GROUP BY ALL
)
SELECT storage_id,
       CASE WHEN confidence BETWEEN 0 AND 1 THEN least_confidence END AS threshold,
       CASE WHEN confidence >= threshold THEN 'accept' ELSE 'review' END AS route
FROM predictions LEFT JOIN thresholds USING (model_version, prediction)
