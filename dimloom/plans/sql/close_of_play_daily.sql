WITH {fact},
days AS (
  SELECT f.work_item_id, f.start_ts, f.history_id, f.status_id, f.location_id, f.staff_id, CAST(d AS DATE) AS day
  FROM fact f,
       LATERAL unnest(generate_series(CAST(f.start_ts AS DATE),
                                      COALESCE(CAST(f.end_ts AS DATE), DATE '2024-12-31'),
                                      INTERVAL 1 DAY)) AS g(d)
  WHERE CAST(f.start_ts AS DATE) <= DATE '2024-12-31'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY work_item_id, day ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
  FROM days
)
SELECT work_item_id, day, status_id, location_id, staff_id FROM ranked WHERE rk = 1
