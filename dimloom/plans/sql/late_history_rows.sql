SELECT h.state_history_id, h.work_item_id, h.start_date, h.landed_at,
       CAST(floor(date_diff('second', h.start_date, m.mx) / 86400.0) AS INTEGER) AS lag_days
FROM state_history h
JOIN LATERAL (
  SELECT max(e.start_date) AS mx FROM state_history e
  WHERE e.work_item_id = h.work_item_id AND e.landed_at < h.landed_at AND e.start_date IS NOT NULL
) m ON TRUE
WHERE h.start_date IS NOT NULL AND m.mx > h.start_date
