SELECT 'work_items' AS table_name, count(*) AS rows, count(DISTINCT work_item_id) AS distinct_keys,
       count(*) FILTER (WHERE work_item_id IS NULL) AS null_keys, max(work_item_id) AS max_key,
       count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM work_items
UNION ALL SELECT 'state_history', count(*), count(DISTINCT state_history_id), count(*) FILTER (WHERE state_history_id IS NULL),
       max(state_history_id), count(DISTINCT landed_at), min(landed_at), max(landed_at) FROM state_history
UNION ALL SELECT 'staff_employees', count(*), count(DISTINCT staff_id), count(*) FILTER (WHERE staff_id IS NULL),
       max(staff_id), count(DISTINCT landed_at), min(landed_at), max(landed_at) FROM staff_employees
UNION ALL SELECT 'staff_managers', count(*), count(DISTINCT staff_id), count(*) FILTER (WHERE staff_id IS NULL),
       max(staff_id), count(DISTINCT landed_at), min(landed_at), max(landed_at) FROM staff_managers
