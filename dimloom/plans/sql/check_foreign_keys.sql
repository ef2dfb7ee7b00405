WITH refs AS (
  SELECT 'state_history.work_item_id' AS reference, work_item_id AS v,
         work_item_id IN (SELECT work_item_id FROM work_items) AS ok FROM state_history
  UNION ALL SELECT 'state_history.status_id', status_id, status_id IN (SELECT status_id FROM statuses) FROM state_history
  UNION ALL SELECT 'state_history.location_id', location_id, location_id IN (SELECT location_id FROM offices) FROM state_history
  UNION ALL SELECT 'work_items.priority_id', priority_id, priority_id IN (SELECT priority_id FROM priorities) FROM work_items
  UNION ALL SELECT 'work_items.assigned_to', assigned_to,
                   assigned_to IN (SELECT staff_id FROM staff_employees WHERE staff_id IS NOT NULL) FROM work_items
  UNION ALL SELECT 'staff_employees.role', role, role IN (SELECT role_id FROM staff_roles) FROM staff_employees
  UNION ALL SELECT 'staff_employees.location', location, location IN (SELECT location_id FROM offices) FROM staff_employees
  UNION ALL SELECT 'staff_managers.role', role, role IN (SELECT role_id FROM staff_roles) FROM staff_managers
  UNION ALL SELECT 'staff_managers.location', location, location IN (SELECT location_id FROM offices) FROM staff_managers
), names AS (
  SELECT * FROM (VALUES ('state_history.work_item_id'), ('state_history.status_id'), ('state_history.location_id'),
                        ('work_items.priority_id'), ('work_items.assigned_to'), ('staff_employees.role'),
                        ('staff_employees.location'), ('staff_managers.role'), ('staff_managers.location')) t(reference)
)
SELECT n.reference,
       count(r.v) AS bad_rows,
       count(DISTINCT r.v) AS bad_values
FROM names n LEFT JOIN refs r ON r.reference = n.reference AND r.v IS NOT NULL AND NOT r.ok
GROUP BY n.reference
