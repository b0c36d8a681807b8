-- arrived_timed: each waiting document that is a JSON object, once.
objects AS (
    SELECT DISTINCT batch_id, row_no, CASE WHEN json_valid(doc_json) THEN doc_json::JSON END AS doc
    FROM prediction_batches
),
arrived AS (SELECT *, doc ->> 'ingested_at' AS ingested_at FROM objects WHERE json_type(doc) = 'OBJECT'),
-- include timed rows=arrived
