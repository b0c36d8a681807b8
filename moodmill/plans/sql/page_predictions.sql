WITH
paged AS (
    SELECT storage_id, (row_number() OVER (ORDER BY storage_id DESC) - 1) // 100 + 1 AS page_no FROM predictions
)
SELECT page_no,
       lag(min(storage_id)) OVER (ORDER BY page_no) AS page_cursor,
       count(*)::INTEGER AS n_docs,
       max(storage_id) AS first_id,
       min(storage_id) AS next_cursor
FROM paged
GROUP BY page_no
