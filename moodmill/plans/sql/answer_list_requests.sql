WITH
-- include documents
-- include requests
listings AS (
    SELECT request_id, first_day, last_day,
           coalesce(sentiment, '') AS class,
           coalesce(nullif(lower(page_cursor), ''), '~') AS below,
           least(try_cast(coalesce(page_limit, '100') AS DOUBLE), 1000) AS page_size,
           has_sound_dates
               AND regexp_full_match(coalesce(page_cursor, ''), '([0-9a-fA-F]{24})?')
               AND regexp_full_match(coalesce(page_limit, '100'), '0*[1-9][0-9]*') AS is_valid
    FROM requests
    WHERE endpoint = 'sentiments'
),
listed AS (
    SELECT request_id, max(storage_id, 1000)[:any_value(page_size)::INTEGER] AS page
    FROM listings JOIN documents ON day_text BETWEEN first_day AND last_day
    WHERE is_valid AND storage_id < below AND (class = '' OR class = prediction)
    GROUP BY request_id
)
SELECT request_id, generate_subscripts(page, 1)::INTEGER AS pos, 'ok' AS status,
       unnest(page) AS storage_id, page[-1] AS next_cursor
FROM listed
UNION ALL
SELECT request_id, 0, if(is_valid, 'empty', 'invalid'), NULL, NULL FROM listings ANTI JOIN listed USING (request_id)
