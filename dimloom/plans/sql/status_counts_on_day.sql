WITH {fact},
touching AS (
  SELECT *, row_number() OVER (PARTITION BY work_item_id ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
  FROM fact
  WHERE CAST(start_ts AS DATE) <= DATE '2024-06-28'
    AND (end_ts IS NULL OR CAST(end_ts AS DATE) >= DATE '2024-06-28')
)
SELECT t.status_id, s.description AS status_name, count(*) AS items
FROM touching t LEFT JOIN statuses s ON s.status_id = t.status_id
WHERE rk = 1
GROUP BY t.status_id, s.description
