WITH {fact},
h AS (
  SELECT work_item_id, completed_date AS header_completed FROM work_items
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, completed_date DESC NULLS LAST) = 1
),
d AS (SELECT work_item_id, min(start_ts) AS history_completed FROM fact WHERE status_id = 3 GROUP BY 1)
SELECT work_item_id,
       CASE WHEN history_completed IS NULL THEN 'header_only' WHEN header_completed IS NULL THEN 'history_only'
            WHEN history_completed = header_completed THEN 'equal' ELSE 'differ' END AS kind,
       header_completed, history_completed,
       (epoch_us(history_completed) - epoch_us(header_completed)) / 1000000.0 AS gap_seconds
FROM h LEFT JOIN d USING (work_item_id) WHERE header_completed IS NOT NULL OR history_completed IS NOT NULL
