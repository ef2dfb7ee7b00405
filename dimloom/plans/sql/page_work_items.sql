WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id
                   ORDER BY landed_at DESC, completed_date DESC NULLS LAST, target_date DESC NULLS LAST) AS rn
                 FROM work_items) t WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY target_date ASC NULLS LAST, work_item_id) AS position,
       work_item_id, target_date, subject
FROM latest
ORDER BY target_date ASC NULLS LAST, work_item_id
LIMIT 50 OFFSET 100
