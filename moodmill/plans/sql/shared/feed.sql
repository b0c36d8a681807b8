-- deliveries: the feed's rows with their times in UTC. lines: each line with a text, once.
-- include timed rows=comment_stream
deliveries AS (
    SELECT line_id AS id, value AS text, written_at,
           make_timestamp(epoch_us(received_at)) AS arrived_at,
           coalesce(written_at, arrived_at) AS event_at
    FROM comment_stream_timed
),
lines AS (SELECT DISTINCT * FROM deliveries WHERE text IS NOT NULL),
