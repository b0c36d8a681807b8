WITH
-- include full_model
bodies AS (SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM predict_requests),
asked AS (
    SELECT request_id AS id,
           regexp_replace(body ->> 'text', '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS text
    FROM bodies
    WHERE text != ''
),
asked_cleaned AS (SELECT id, lower(regexp_replace(text, '[^A-Za-z0-9_\t-\r ]', '', 'g')) AS text_clean FROM asked),
-- include tokens rows=asked stop=stop_words
-- include hashes rows=asked
-- include scores name=model rows=asked terms=asked_terms
answers AS (SELECT * FROM predict_requests LEFT JOIN model_scores ON request_id = id)
SELECT request_id, if(id IS NULL, 'text required', 'ok') AS status,
       prediction, confidence, p_positivo, p_negativo, p_neutral
FROM answers
