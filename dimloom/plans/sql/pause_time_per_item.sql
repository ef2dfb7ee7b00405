WITH {fact},
held AS (
  SELECT work_item_id, sum(date_diff('second', start_ts, COALESCE(end_ts, TIMESTAMP '2025-01-01 00:00:00'))) AS hold_seconds
  FROM fact WHERE status_id = 4 GROUP BY work_item_id
),
rep AS (
  SELECT * FROM (SELECT work_item_id, days_paused_for,
                        row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, days_paused_for DESC NULLS LAST) AS rn
                 FROM work_items) t WHERE rn = 1 AND days_paused_for IS NOT NULL
)
SELECT COALESCE(h.work_item_id, r.work_item_id) AS work_item_id, COALESCE(h.hold_seconds, 0) AS hold_seconds,
       CAST(r.days_paused_for AS INTEGER) AS reported_days,
       COALESCE(h.hold_seconds, 0) / 86400.0 - r.days_paused_for AS gap_days
FROM held h FULL OUTER JOIN rep r ON h.work_item_id = r.work_item_id
