WITH k AS (
  SELECT 'work_items' AS table_name, landed_at, work_item_id AS key_value,
         count(*) AS rows, count(DISTINCT w) AS distinct_rows
  FROM work_items w WHERE work_item_id IS NOT NULL GROUP BY landed_at, work_item_id
  UNION ALL
  SELECT 'state_history', landed_at, state_history_id, count(*), count(DISTINCT h)
  FROM state_history h WHERE state_history_id IS NOT NULL GROUP BY landed_at, state_history_id
  UNION ALL
  SELECT 'staff_employees', landed_at, staff_id, count(*), count(DISTINCT e)
  FROM staff_employees e WHERE staff_id IS NOT NULL GROUP BY landed_at, staff_id
  UNION ALL
  SELECT 'staff_managers', landed_at, staff_id, count(*), count(DISTINCT m)
  FROM staff_managers m WHERE staff_id IS NOT NULL GROUP BY landed_at, staff_id
)
SELECT table_name, landed_at, key_value, rows, distinct_rows FROM k WHERE distinct_rows > 1
