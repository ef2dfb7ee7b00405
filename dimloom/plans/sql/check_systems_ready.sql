WITH l AS (
  SELECT landed_at FROM work_items UNION SELECT landed_at FROM state_history
  UNION SELECT landed_at FROM staff_employees UNION SELECT landed_at FROM staff_managers
), f AS (
  SELECT landed_at,
         landed_at IN (SELECT landed_at FROM work_items) AS has_work_items,
         landed_at IN (SELECT landed_at FROM state_history) AS has_state_history,
         landed_at IN (SELECT landed_at FROM staff_employees) AS has_employees,
         landed_at IN (SELECT landed_at FROM staff_managers) AS has_managers
  FROM l
)
SELECT *, has_work_items AND has_state_history AND has_employees AND has_managers AS ready,
       CAST((NOT has_work_items)::INT + (NOT has_state_history)::INT + (NOT has_employees)::INT
            + (NOT has_managers)::INT AS INTEGER) AS missing
FROM f
