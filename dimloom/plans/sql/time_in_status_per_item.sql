WITH {fact}
SELECT work_item_id, status_id, count(*) AS intervals,
       sum(date_diff('second', start_ts, COALESCE(end_ts, TIMESTAMP '2025-01-01 00:00:00'))) AS seconds,
       sum(date_diff('second', start_ts, COALESCE(end_ts, TIMESTAMP '2025-01-01 00:00:00'))) / 86400.0 AS days
FROM fact
GROUP BY work_item_id, status_id
