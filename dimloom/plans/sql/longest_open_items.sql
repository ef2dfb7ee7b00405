WITH {fact},
per AS (
  SELECT work_item_id, min(start_ts) AS first_start,
         max(status_id) FILTER (WHERE is_current) AS status_id
  FROM fact GROUP BY work_item_id
),
aged AS (
  SELECT work_item_id, status_id, first_start,
         CAST(floor(date_diff('second', first_start, TIMESTAMP '2025-01-01 00:00:00') / 86400.0) AS INTEGER) AS age_days
  FROM per WHERE status_id NOT IN (3, 5)
)
SELECT CAST(row_number() OVER (ORDER BY age_days DESC, work_item_id) AS INTEGER) AS rank,
       work_item_id, status_id, first_start, age_days
FROM aged
ORDER BY age_days DESC, work_item_id
LIMIT 100
