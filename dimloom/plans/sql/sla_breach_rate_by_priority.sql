WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id
                   ORDER BY landed_at DESC, completed_date DESC NULLS LAST, target_date DESC NULLS LAST) AS rn
                 FROM work_items) t WHERE rn = 1
)
SELECT priority_id,
       CAST(year(completed_date) + CASE WHEN month(completed_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(((month(completed_date) + 6) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       count(*) AS completed,
       count(*) FILTER (WHERE completed_date > target_date) AS breached,
       count(*) FILTER (WHERE completed_date > target_date) / count(*) AS breach_rate
FROM latest WHERE completed_date IS NOT NULL AND target_date IS NOT NULL
GROUP BY ALL
