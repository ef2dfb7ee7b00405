WITH days AS (
  SELECT (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS day
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
),
views AS (SELECT day, v, CASE WHEN v = 0 THEN day + INTERVAL 26 HOUR ELSE TIMESTAMP '9999-01-01' END AS known FROM days, range(2) r(v)),
folded AS (
  SELECT day, v, work_item_id, start_date AS s, status_id, min(state_history_id) AS h, max(end_date) AS e
  FROM views JOIN state_history x ON x.landed_at <= known
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
    AND status_id IN (SELECT status_id FROM statuses) AND location_id IN (SELECT location_id FROM offices)
    AND EXISTS (SELECT 1 FROM work_items w WHERE w.work_item_id = x.work_item_id AND w.landed_at <= known)
  GROUP BY ALL
),
ordered AS (SELECT *, lead(s) OVER (PARTITION BY day, v, work_item_id ORDER BY s, h, status_id) AS nxt FROM folded),
state AS (
  SELECT day, v, work_item_id, status_id FROM ordered
  WHERE s::DATE <= day AND (CASE WHEN nxt IS NOT NULL AND (e IS NULL OR e > nxt) THEN nxt ELSE e END IS NULL
                            OR (CASE WHEN nxt IS NOT NULL AND (e IS NULL OR e > nxt) THEN nxt ELSE e END)::DATE >= day)
  QUALIFY row_number() OVER (PARTITION BY day, v, work_item_id ORDER BY s DESC, h DESC, status_id DESC) = 1
),
items AS (SELECT day, status_id, work_item_id, count(*) FILTER (v = 0) AS old, count(*) FILTER (v = 1) AS new FROM state GROUP BY ALL)
SELECT day, status_id, description AS status_name, sum(old)::BIGINT AS reported_items, sum(new)::BIGINT AS restated_items,
       count(*) FILTER (old <> new) AS differing_items
FROM items JOIN statuses USING (status_id) GROUP BY ALL
