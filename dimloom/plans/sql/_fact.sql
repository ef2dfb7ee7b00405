wi_latest AS (
  SELECT work_item_id, assigned_to AS staff_id
  FROM (SELECT work_item_id, assigned_to,
               row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, assigned_to DESC) AS rn
        FROM work_items) t
  WHERE rn = 1
),
clean AS (
  SELECT h.*, w.staff_id
  FROM state_history h JOIN wi_latest w ON h.work_item_id = w.work_item_id
  WHERE h.start_date IS NOT NULL
    AND (h.end_date IS NULL OR h.end_date >= h.start_date)
    AND h.status_id IN (SELECT status_id FROM statuses)
    AND h.location_id IN (SELECT location_id FROM offices)
),
folded AS (
  SELECT work_item_id, start_date AS start_ts, status_id,
         min(state_history_id) AS history_id,
         (list(location_id ORDER BY landed_at DESC, location_id DESC))[1] AS location_id,
         max(end_date) AS end_raw,
         max(staff_id) AS staff_id
  FROM clean
  GROUP BY work_item_id, start_date, status_id
),
ordered AS (
  SELECT *,
         lead(start_ts) OVER (PARTITION BY work_item_id ORDER BY start_ts, history_id, status_id) AS next_start,
         lag(status_id) OVER (PARTITION BY work_item_id ORDER BY start_ts, history_id, status_id) AS prev_status_id,
         lag(location_id) OVER (PARTITION BY work_item_id ORDER BY start_ts, history_id, status_id) AS prev_location_id,
         row_number() OVER (PARTITION BY work_item_id ORDER BY start_ts, history_id, status_id) AS seq
  FROM folded
),
fact AS (
  SELECT work_item_id, start_ts, status_id, history_id, location_id, staff_id,
         CASE WHEN next_start IS NOT NULL AND (end_raw IS NULL OR end_raw > next_start)
              THEN next_start ELSE end_raw END AS end_ts,
         next_start IS NULL AS is_current,
         next_start, prev_status_id, prev_location_id, seq
  FROM ordered
)
