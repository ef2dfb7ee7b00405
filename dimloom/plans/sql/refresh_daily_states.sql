WITH loads AS (
  SELECT (i + 1)::INTEGER AS load_no,
         CASE WHEN i = 24 THEN DATE '2024-12-31' ELSE (DATE '2023-01-01' + to_months((i + 1)::INTEGER) - INTERVAL 1 DAY)::DATE END AS as_of_day,
         CASE WHEN i = 24 THEN TIMESTAMP '9999-01-01' ELSE TIMESTAMP '2023-01-01 02:00:00' + to_months((i + 1)::INTEGER) END AS known
  FROM range(25) r(i)
),
headers AS (
  SELECT load_no, work_item_id, (list(assigned_to ORDER BY landed_at DESC, assigned_to DESC))[1] AS staff_id
  FROM loads JOIN work_items ON landed_at <= known GROUP BY ALL
),
folded AS (
  SELECT load_no, as_of_day, work_item_id, start_date AS s, status_id, min(state_history_id) AS h, max(end_date) AS e,
         (list(location_id ORDER BY landed_at DESC, location_id DESC))[1] AS location_id
  FROM loads JOIN state_history ON landed_at <= known
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
    AND status_id IN (SELECT status_id FROM statuses) AND location_id IN (SELECT location_id FROM offices)
  GROUP BY load_no, as_of_day, work_item_id, start_date, status_id
),
ordered AS (SELECT *, lead(s) OVER (PARTITION BY load_no, work_item_id ORDER BY s, h, status_id) AS nxt FROM folded),
days AS (
  SELECT load_no, work_item_id, s, h, status_id, location_id,
         unnest(generate_series(s::DATE, coalesce(CASE WHEN e <= nxt OR nxt IS NULL THEN e ELSE nxt END::DATE, as_of_day), INTERVAL 1 DAY))::DATE AS day
  FROM ordered WHERE s::DATE <= as_of_day
),
states AS (
  SELECT load_no, work_item_id, day, status_id, location_id, staff_id FROM days JOIN headers USING (load_no, work_item_id)
  QUALIFY row_number() OVER (PARTITION BY load_no, work_item_id, day ORDER BY s DESC, h DESC, status_id DESC) = 1
),
before AS (SELECT load_no + 1 AS load_no, work_item_id, day, (status_id, location_id, staff_id) AS old FROM states WHERE load_no < 25),
after AS (SELECT load_no, work_item_id, day, (status_id, location_id, staff_id) AS new FROM states)
SELECT load_no::INTEGER AS load_no, date_trunc('month', day)::DATE AS month, count(*) FILTER (old IS NULL) AS rows_added,
       count(*) FILTER (new IS NULL) AS rows_removed, count(*) FILTER (old <> new) AS rows_changed
FROM after FULL JOIN before USING (load_no, work_item_id, day)
WHERE old IS DISTINCT FROM new GROUP BY ALL
