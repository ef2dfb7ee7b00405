WITH told AS (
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
keyed AS (SELECT *, landed_at + INTERVAL 500 MILLISECOND AS s, end_ts + INTERVAL 500 MILLISECOND AS e FROM posting)
SELECT kind, staff_id, landed_at AS start_ts, role AS role_id, location AS location_id, end_ts,
       strftime(s, '%Y%m%d')::INT AS start_date_key, strftime(s, '%H%M%S')::INT AS start_time_key,
       coalesce(strftime(e, '%Y%m%d')::INT, -1) AS end_date_key, coalesce(strftime(e, '%H%M%S')::INT, -1) AS end_time_key,
       next_start IS NULL AS is_current
FROM keyed
