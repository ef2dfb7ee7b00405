WITH {fact}
SELECT location_id, CAST(date_trunc('month', start_ts) AS DATE) AS month, status_id, count(*) AS intervals,
       count(DISTINCT work_item_id) AS items,
       sum(date_diff('second', start_ts, COALESCE(end_ts, TIMESTAMP '2025-01-01 00:00:00'))) / 3600.0 AS hours
FROM fact GROUP BY ALL
