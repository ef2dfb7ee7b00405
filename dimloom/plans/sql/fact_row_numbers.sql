WITH {fact}
SELECT work_item_id, start_ts, status_id,
       row_number() OVER (ORDER BY work_item_id, CAST(strftime(start_ts + INTERVAL 500 MILLISECOND, '%Y%m%d') AS INTEGER),
                                   CAST(strftime(start_ts + INTERVAL 500 MILLISECOND, '%H%M%S') AS INTEGER),
                                   status_id, history_id) AS rn
FROM fact
