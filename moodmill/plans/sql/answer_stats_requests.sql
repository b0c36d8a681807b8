WITH
-- include documents
-- include requests
counts AS (SELECT day_text, coalesce(prediction, '') AS class, count(*) AS n FROM documents GROUP BY ALL),
matches AS (
    SELECT request_id, counts.*
    FROM requests JOIN counts ON day_text BETWEEN first_day AND last_day
    WHERE endpoint = 'stats' AND has_sound_dates
)
SELECT request_id, 'distribution' AS section, class AS item, sum(n)::BIGINT AS n_docs FROM matches GROUP BY ALL
UNION ALL
SELECT request_id, 'trend', day_text, sum(n)::BIGINT FROM matches GROUP BY ALL
UNION ALL
SELECT request_id, 'invalid', '', 0 FROM requests WHERE endpoint = 'stats' AND NOT has_sound_dates
