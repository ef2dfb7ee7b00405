SELECT state_history_id, landed_at,
       CASE WHEN start_date IS NOT NULL AND CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(start_date + INTERVAL 500 MILLISECOND, '%Y%m%d') AS INTEGER) ELSE -1 END AS start_date_key,
       CASE WHEN start_date IS NOT NULL AND CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(start_date + INTERVAL 500 MILLISECOND, '%H%M%S') AS INTEGER) ELSE -1 END AS start_time_key,
       CASE WHEN end_date IS NOT NULL AND CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(end_date + INTERVAL 500 MILLISECOND, '%Y%m%d') AS INTEGER) ELSE -1 END AS end_date_key,
       CASE WHEN end_date IS NOT NULL AND CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
            THEN CAST(strftime(end_date + INTERVAL 500 MILLISECOND, '%H%M%S') AS INTEGER) ELSE -1 END AS end_time_key
FROM state_history
