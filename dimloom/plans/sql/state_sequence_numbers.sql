WITH {fact}
SELECT work_item_id, start_ts, status_id, CAST(seq AS INTEGER) AS seq,
       CAST(count(*) OVER (PARTITION BY work_item_id) AS INTEGER) AS intervals,
       max(start_ts) OVER (PARTITION BY work_item_id) AS latest_start
FROM fact
