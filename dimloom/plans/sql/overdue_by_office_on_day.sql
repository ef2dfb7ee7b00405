WITH {fact}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id
                   ORDER BY landed_at DESC, completed_date DESC NULLS LAST, target_date DESC NULLS LAST) AS rn
                 FROM work_items) t WHERE rn = 1
),
touching AS (
  SELECT *, row_number() OVER (PARTITION BY work_item_id ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
  FROM fact
  WHERE CAST(start_ts AS DATE) <= DATE '2024-06-28'
    AND (end_ts IS NULL OR CAST(end_ts AS DATE) >= DATE '2024-06-28')
),
j AS (
  SELECT t.location_id, CAST(l.target_date AS DATE) AS target_date, CAST(l.completed_date AS DATE) AS completed_date
  FROM touching t LEFT JOIN latest l ON l.work_item_id = t.work_item_id WHERE t.rk = 1
),
s AS (
  SELECT location_id,
         CASE WHEN target_date IS NOT NULL THEN CAST(greatest(0, least(DATE '2024-06-28',
              COALESCE(completed_date, DATE '2024-06-28')) - target_date) AS INTEGER) END AS days_over
  FROM j
)
SELECT location_id, count(*) AS items, count(*) FILTER (WHERE days_over > 0) AS overdue, max(days_over) AS max_days_over
FROM s GROUP BY location_id
