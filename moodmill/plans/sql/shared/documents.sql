-- documents: the stored predictions with their UTC time and day. classified: those of a known class.
documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at),
           make_timestamp(epoch_us(predictions.ingested_at))::DATE AS day,
           coalesce(day::VARCHAR, '') AS day_text
    FROM predictions
),
classified AS (SELECT * FROM documents WHERE prediction IN ('positivo', 'negativo', 'neutral')),
