WITH {fact}
SELECT work_item_id, min(start_ts) AS first_start,
       min(start_ts) FILTER (WHERE status_id = 2) AS first_active,
       date_diff('second', min(start_ts), min(start_ts) FILTER (WHERE status_id = 2)) AS response_seconds
FROM fact
GROUP BY work_item_id
