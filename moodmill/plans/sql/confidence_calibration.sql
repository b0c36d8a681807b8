WITH
-- include bronze
usable AS (
    SELECT * FROM predictions LEFT JOIN labelled ON comment_id = id AND text_original = text
    WHERE confidence BETWEEN 0 AND 1
)
SELECT coalesce(model_version, '') AS model_version,
       least(floor(10 * confidence), 9)::INTEGER AS band,
       count(*) AS n_docs,
       avg(confidence) AS mean_confidence,
       count(label) AS n_judged,
       count(*) FILTER (prediction = label) / nullif(n_judged, 0) AS hit_rate
FROM usable
GROUP BY 1, 2
