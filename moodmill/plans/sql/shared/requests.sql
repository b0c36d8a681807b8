-- requests: each request's range as text bounds on a document's day_text, and whether its dates are readable.
given_dates AS (
    SELECT *, coalesce(from_date, '') AS given_from, coalesce(to_date, '') AS given_to FROM query_requests
),
requests AS (
    SELECT *,
           list_bool_and([
               given = '' OR (regexp_full_match(given, '\d{4}-\d\d-\d\d') AND try_cast(given AS DATE) IS NOT NULL)
               FOR given IN [given_from, given_to]]) AS has_sound_dates,
           if(given_from = '' AND given_to != '', '0', given_from) AS first_day,
           if(given_to = '', '9999-12-31', given_to) AS last_day
    FROM given_dates
),
