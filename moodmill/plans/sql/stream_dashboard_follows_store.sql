WITH
-- include documents
-- include batches
everything AS (
    SELECT day_text AS day, prediction, text_clean, model_version FROM documents
    UNION ALL
    SELECT coalesce(written_at::DATE::VARCHAR, ''), doc ->> 'prediction', doc ->> 'text_clean', doc ->> 'model_version'
    FROM arrived_timed
),
remaining AS (SELECT * FROM everything WHERE model_version IS DISTINCT FROM 'v0.8.0'),
pieces AS (
    SELECT prediction, unnest(string_split(text_clean, ' ')) AS word
    FROM remaining
    WHERE prediction IN ('positivo', 'negativo', 'neutral')
),
cloud AS (
    SELECT prediction, word, count(*) AS n_uses
    FROM pieces
    WHERE length(word) >= 3 AND word NOT IN (SELECT lower(word) FROM stop_words)
    GROUP BY prediction, word
    QUALIFY row_number() OVER (PARTITION BY prediction ORDER BY n_uses DESC, word) <= 50
)
SELECT 'distribution' AS section, coalesce(prediction, '') AS item, count(*) AS n FROM remaining GROUP BY ALL
UNION ALL
SELECT 'trend', day, count(*) FROM remaining GROUP BY ALL
UNION ALL
SELECT * FROM cloud
