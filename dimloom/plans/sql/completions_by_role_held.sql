WITH {fact},
told AS (
  SELECT DISTINCT 'employee' AS kind, staff_id, landed_at, role, location, end_date FROM staff_employees WHERE staff_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'manager', staff_id, landed_at, role, location, end_date FROM staff_managers WHERE staff_id IS NOT NULL
),
single AS (SELECT * FROM told QUALIFY count(*) OVER (PARTITION BY kind, staff_id, landed_at) = 1),
seen AS (
  SELECT *, lag((role, location)) OVER w AS before, row_number() OVER w AS n,
         last_value(end_date) OVER (PARTITION BY kind, staff_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_end
  FROM single WINDOW w AS (PARTITION BY kind, staff_id ORDER BY landed_at)
),
starts AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY kind, staff_id ORDER BY landed_at) AS next_start
  FROM seen WHERE n = 1 OR role IS DISTINCT FROM before[1] OR location IS DISTINCT FROM before[2]
),
posting AS (SELECT *, CASE WHEN next_start IS NOT NULL THEN next_start WHEN last_end IS NOT NULL THEN greatest(last_end, landed_at) END AS end_ts FROM starts),
done AS (SELECT work_item_id, min(start_ts) AS at, arg_min(staff_id, start_ts) AS staff_id FROM fact WHERE status_id = 3 GROUP BY 1)
SELECT p.role AS role_then, n.role AS role_now, count(*) AS completed, count(DISTINCT d.staff_id) AS staff
FROM done d
LEFT JOIN posting p ON p.kind = 'employee' AND p.staff_id = d.staff_id AND p.landed_at <= d.at AND (p.end_ts IS NULL OR p.end_ts > d.at)
LEFT JOIN posting n ON n.kind = 'employee' AND n.staff_id = d.staff_id AND n.next_start IS NULL
GROUP BY ALL
