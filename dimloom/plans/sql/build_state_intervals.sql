WITH {fact}
SELECT work_item_id, start_ts, status_id, history_id, location_id, staff_id, end_ts,
       CASE WHEN CAST(start_ts + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(start_ts + INTERVAL 500 MILLISECOND, '%Y%m%d') AS INTEGER) ELSE -1 END AS start_date_key,
       CASE WHEN CAST(start_ts + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(start_ts + INTERVAL 500 MILLISECOND, '%H%M%S') AS INTEGER) ELSE -1 END AS start_time_key,
       CASE WHEN end_ts IS NOT NULL AND CAST(end_ts + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(end_ts + INTERVAL 500 MILLISECOND, '%Y%m%d') AS INTEGER) ELSE -1 END AS end_date_key,
       CASE WHEN end_ts IS NOT NULL AND CAST(end_ts + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(end_ts + INTERVAL 500 MILLISECOND, '%H%M%S') AS INTEGER) ELSE -1 END AS end_time_key,
       is_current
FROM fact
