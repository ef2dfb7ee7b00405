WITH {fact}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id
                   ORDER BY landed_at DESC, completed_date DESC NULLS LAST, target_date DESC NULLS LAST) AS rn
                 FROM work_items) t WHERE rn = 1
),
days AS (
  SELECT f.work_item_id, f.start_ts, f.history_id, f.status_id, CAST(d AS DATE) AS day
  FROM fact f,
       LATERAL unnest(generate_series(CAST(f.start_ts AS DATE),
                                      COALESCE(CAST(f.end_ts AS DATE), DATE '2024-12-31'),
                                      INTERVAL 1 DAY)) AS g(d)
  WHERE CAST(f.start_ts AS DATE) <= DATE '2024-12-31'
),
cop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id, day
                                               ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
                 FROM days) t WHERE rk = 1
),
j AS (
  SELECT c.work_item_id, c.day, c.status_id, CAST(l.target_date AS DATE) AS target_date,
         CAST(l.completed_date AS DATE) AS completed_date
  FROM cop c LEFT JOIN latest l ON l.work_item_id = c.work_item_id
)
SELECT work_item_id, day, status_id, target_date, completed_date,
       CASE WHEN target_date IS NOT NULL
            THEN CAST(greatest(0, least(day, COALESCE(completed_date, day)) - target_date) AS INTEGER) END AS days_over_sla,
       COALESCE(least(day, COALESCE(completed_date, day)) - target_date > 0, FALSE) AS is_overdue
FROM j
