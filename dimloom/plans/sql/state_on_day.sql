WITH {fact},
touching AS (
  SELECT *, row_number() OVER (PARTITION BY work_item_id ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
  FROM fact
  WHERE CAST(start_ts AS DATE) <= DATE '2024-06-28'
    AND (end_ts IS NULL OR CAST(end_ts AS DATE) >= DATE '2024-06-28')
)
SELECT work_item_id, status_id, location_id, staff_id, start_ts FROM touching WHERE rk = 1
