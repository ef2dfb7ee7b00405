WITH items AS (SELECT DISTINCT work_item_id FROM work_items)
SELECT h.state_history_id, h.work_item_id, h.status_id, h.location_id, h.start_date, h.end_date,
       h.elapsed_days, h.landed_at,
       CASE WHEN h.start_date IS NULL THEN 'no_start'
            WHEN h.end_date < h.start_date THEN 'end_before_start'
            WHEN h.status_id NOT IN (SELECT status_id FROM statuses) THEN 'unknown_status'
            WHEN h.location_id NOT IN (SELECT location_id FROM offices) THEN 'unknown_office'
            WHEN h.work_item_id NOT IN (SELECT work_item_id FROM items) THEN 'unknown_item'
       END AS reason
FROM state_history h
WHERE h.start_date IS NULL OR h.end_date < h.start_date
   OR h.status_id NOT IN (SELECT status_id FROM statuses)
   OR h.location_id NOT IN (SELECT location_id FROM offices)
   OR h.work_item_id NOT IN (SELECT work_item_id FROM items)
