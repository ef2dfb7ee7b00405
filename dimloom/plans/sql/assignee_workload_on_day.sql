WITH {fact},
touching AS (
  SELECT *, row_number() OVER (PARTITION BY work_item_id ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
  FROM fact
  WHERE CAST(start_ts AS DATE) <= DATE '2024-06-28'
    AND (end_ts IS NULL OR CAST(end_ts AS DATE) >= DATE '2024-06-28')
)
SELECT staff_id, count(*) AS open_items,
       count(*) FILTER (WHERE status_id = 1) AS queued,
       count(*) FILTER (WHERE status_id = 2) AS active,
       count(*) FILTER (WHERE status_id = 4) AS on_hold
FROM touching
WHERE rk = 1 AND status_id IN (1, 2, 4)
GROUP BY staff_id
