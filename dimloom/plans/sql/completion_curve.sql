WITH {fact},
per AS (
  SELECT work_item_id, min(start_ts) AS f, min(start_ts) FILTER (status_id = 3) AS done,
         max(start_ts) FILTER (is_current AND status_id = 5) AS gone
  FROM fact GROUP BY work_item_id
),
prio AS (
  SELECT work_item_id, priority_id FROM work_items
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, priority_id DESC) = 1
),
w AS (
  SELECT priority_id, coalesce(done <= TIMESTAMP '2025-01-01', false) AS is_done,
         floor(epoch(least(coalesce(done, gone, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') - f) / 86400)::INT AS days
  FROM per JOIN prio USING (work_item_id) WHERE f <= TIMESTAMP '2025-01-01'
),
d AS (SELECT priority_id, days, count(*) AS done_items FROM w WHERE is_done GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM w WHERE w.priority_id = d.priority_id AND w.days >= d.days) AS at_risk FROM d)
SELECT priority_id, days, at_risk, done_items,
       1 - product(1 - done_items / at_risk) OVER (PARTITION BY priority_id ORDER BY days) AS share_done
FROM r
