WITH extract AS (
  SELECT landed_at, lag(landed_at) OVER (ORDER BY landed_at) AS previous FROM (SELECT DISTINCT landed_at FROM hr_employments)
),
names AS (SELECT lower(rtrim(role, ' ')) AS name, arg_min(role, role_id) AS role FROM staff_roles GROUP BY 1),
derived AS (
  SELECT DISTINCT e.landed_at, e.person_id, concat_ws(' ', trim(p.first_name, ' '), trim(p.last_name, ' ')) AS staff_name,
         coalesce(left(trim(p.first_name, ' '), 1), '') || coalesce(left(trim(p.last_name, ' '), 1), '') AS initials,
         n.role, left(abs(e.person_id)::VARCHAR, 1)::INT AS location, e.hire_date::DATE AS start_date
  FROM hr_employments e JOIN hr_people p USING (person_id, landed_at)
  JOIN names n ON lower(rtrim(e.job_title, ' ')) = n.name JOIN extract x ON x.landed_at = e.landed_at
  WHERE regexp_matches(coalesce(p.first_name, '') || coalesce(p.last_name, ''), '\pL')
    AND e.person_id IN (SELECT assigned_to FROM work_items w WHERE w.landed_at <= x.landed_at AND (x.previous IS NULL OR w.landed_at > x.previous))
),
single AS (SELECT * FROM derived QUALIFY count(*) OVER (PARTITION BY landed_at, person_id) = 1),
seen AS (SELECT *, lag((staff_name, role, start_date)) OVER w AS before, row_number() OVER w AS n FROM single WINDOW w AS (PARTITION BY person_id ORDER BY landed_at)),
versions AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY person_id ORDER BY landed_at) AS valid_to FROM seen
  WHERE n = 1 OR staff_name IS DISTINCT FROM before[1] OR role IS DISTINCT FROM before[2] OR start_date IS DISTINCT FROM before[3]
)
SELECT row_number() OVER (ORDER BY landed_at, person_id::VARCHAR) AS staff_sk, person_id::VARCHAR AS source_staff_id, staff_name, initials, role, location,
       start_date, landed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
