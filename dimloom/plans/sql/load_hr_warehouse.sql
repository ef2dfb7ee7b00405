WITH batches AS (
  SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS n
  FROM (SELECT landed_at FROM hr_people INTERSECT SELECT landed_at FROM hr_employments) t
),
told AS (
  SELECT e.person_id, b.landed_at, count(DISTINCT coalesce('=' || lower(rtrim(job_title, ' ')), '')) AS titles, max(lower(rtrim(job_title, ' '))) AS job_title
  FROM hr_employments e JOIN batches b USING (landed_at)
  GROUP BY e.person_id, b.landed_at
),
-- Every person in every batch, without those whose title the batch leaves open.
states AS (
  SELECT p.person_id, b.landed_at, t.titles IS NOT NULL AS holds, t.job_title
  FROM (SELECT DISTINCT person_id FROM told) p CROSS JOIN batches b
  LEFT JOIN told t ON t.person_id = p.person_id AND t.landed_at = b.landed_at
  WHERE coalesce(t.titles, 1) = 1
),
changes AS (
  SELECT * FROM states
  QUALIFY (holds, coalesce('=' || job_title, '')) IS DISTINCT FROM lag((holds, coalesce('=' || job_title, ''))) OVER (PARTITION BY person_id ORDER BY landed_at)
),
periods AS (SELECT *, lead(landed_at) OVER (PARTITION BY person_id ORDER BY landed_at) AS end_ts FROM changes)
SELECT person_id, landed_at AS start_ts, job_title, end_ts, row_number() OVER (PARTITION BY person_id ORDER BY landed_at DESC) = 1 AS is_current
FROM periods WHERE holds
