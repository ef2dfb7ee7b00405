SELECT 'work_items' AS table_name, 'description' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE description IS NULL) AS bad_rows FROM work_items
UNION ALL SELECT 'work_items', 'sla', 'not_null', count(*) FILTER (WHERE sla IS NULL) FROM work_items
UNION ALL SELECT 'work_items', 'subject', 'not_null', count(*) FILTER (WHERE subject IS NULL) FROM work_items
UNION ALL SELECT 'work_items', 'priority_id', 'not_null', count(*) FILTER (WHERE priority_id IS NULL) FROM work_items
UNION ALL SELECT 'work_items', 'assigned_to', 'not_null', count(*) FILTER (WHERE assigned_to IS NULL) FROM work_items
UNION ALL SELECT 'work_items', 'description', 'max_length', count(*) FILTER (WHERE length(description) > 256) FROM work_items
UNION ALL SELECT 'work_items', 'subject', 'max_length', count(*) FILTER (WHERE length(subject) > 256) FROM work_items
UNION ALL SELECT 'work_items', 'sla', 'range', count(*) FILTER (WHERE sla < 0 OR sla > 255) FROM work_items
UNION ALL SELECT 'work_items', 'priority_id', 'range', count(*) FILTER (WHERE priority_id < 0 OR priority_id > 255) FROM work_items
UNION ALL SELECT 'work_items', 'days_paused_for', 'range', count(*) FILTER (WHERE days_paused_for < 0 OR days_paused_for > 255) FROM work_items
UNION ALL SELECT 'state_history', 'work_item_id', 'not_null', count(*) FILTER (WHERE work_item_id IS NULL) FROM state_history
UNION ALL SELECT 'state_history', 'status_id', 'not_null', count(*) FILTER (WHERE status_id IS NULL) FROM state_history
UNION ALL SELECT 'state_history', 'location_id', 'not_null', count(*) FILTER (WHERE location_id IS NULL) FROM state_history
UNION ALL SELECT 'state_history', 'status_id', 'range', count(*) FILTER (WHERE status_id < 0 OR status_id > 255) FROM state_history
UNION ALL SELECT 'state_history', 'location_id', 'range', count(*) FILTER (WHERE location_id < 0 OR location_id > 255) FROM state_history
UNION ALL SELECT 'staff_employees', 'forename', 'max_length', count(*) FILTER (WHERE length(forename) > 20) FROM staff_employees
UNION ALL SELECT 'staff_employees', 'surname', 'max_length', count(*) FILTER (WHERE length(surname) > 20) FROM staff_employees
UNION ALL SELECT 'staff_employees', 'initials', 'max_length', count(*) FILTER (WHERE length(initials) > 3) FROM staff_employees
UNION ALL SELECT 'staff_employees', 'image_url', 'max_length', count(*) FILTER (WHERE length(image_url) > 150) FROM staff_employees
UNION ALL SELECT 'staff_managers', 'forename', 'max_length', count(*) FILTER (WHERE length(forename) > 20) FROM staff_managers
UNION ALL SELECT 'staff_managers', 'surname', 'max_length', count(*) FILTER (WHERE length(surname) > 20) FROM staff_managers
UNION ALL SELECT 'staff_managers', 'initials', 'max_length', count(*) FILTER (WHERE length(initials) > 3) FROM staff_managers
UNION ALL SELECT 'staff_managers', 'image_url', 'max_length', count(*) FILTER (WHERE length(image_url) > 150) FROM staff_managers
