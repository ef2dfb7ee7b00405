WITH items AS (SELECT DISTINCT work_item_id FROM work_items),
r AS (
  SELECT h.*, CASE WHEN h.start_date IS NULL THEN 'no_start'
                   WHEN h.end_date < h.start_date THEN 'end_before_start'
                   WHEN h.status_id NOT IN (SELECT status_id FROM statuses) THEN 'unknown_status'
                   WHEN h.location_id NOT IN (SELECT location_id FROM offices) THEN 'unknown_office'
                   WHEN h.work_item_id NOT IN (SELECT work_item_id FROM items) THEN 'unknown_item' END AS reason
  FROM state_history h
)
SELECT landed_at, reason, count(*) AS rows, count(DISTINCT work_item_id) AS items
FROM r WHERE reason IS NOT NULL GROUP BY landed_at, reason
