WITH f AS (
  SELECT work_item_id, target_date AS first_target FROM work_items
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at, target_date NULLS LAST) = 1
),
l AS (
  SELECT work_item_id, target_date, completed_date, priority_id FROM work_items
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, completed_date DESC NULLS LAST,
    target_date DESC NULLS LAST, priority_id DESC NULLS LAST) = 1
)
SELECT priority_id, count(*) AS items, count(*) FILTER (first_target <> target_date) AS moved_items,
       avg((epoch_us(target_date) - epoch_us(first_target)) / 86400000000.0) FILTER (first_target <> target_date) AS mean_move_days,
       count(completed_date) AS completed, count(*) FILTER (completed_date > first_target) AS late_to_first,
       count(*) FILTER (completed_date > target_date) AS late_to_last,
       count(*) FILTER (completed_date > first_target AND completed_date <= target_date) AS hidden_late
FROM f JOIN l USING (work_item_id) WHERE first_target IS NOT NULL AND target_date IS NOT NULL GROUP BY priority_id
