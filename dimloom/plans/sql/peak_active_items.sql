WITH {fact},
act AS (
  SELECT staff_id, work_item_id, start_ts, coalesce(end_ts, TIMESTAMP '2025-01-01') AS end_ts
  FROM fact WHERE status_id = 2 AND coalesce(end_ts, TIMESTAMP '2025-01-01') > start_ts
),
ev AS (
  SELECT staff_id, ts, sum(d) AS d
  FROM (SELECT staff_id, start_ts AS ts, 1 AS d FROM act UNION ALL SELECT staff_id, end_ts, -1 FROM act) t GROUP BY ALL
),
run AS (SELECT staff_id, ts, sum(d) OVER (PARTITION BY staff_id ORDER BY ts) AS n FROM ev)
SELECT staff_id, n::BIGINT AS peak_items, ts AS peak_start FROM run
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY n DESC, ts) = 1
