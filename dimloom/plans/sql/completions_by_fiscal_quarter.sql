WITH {fact},
done AS (SELECT work_item_id, CAST(min(start_ts) AS DATE) AS d FROM fact WHERE status_id = 3 GROUP BY work_item_id),
prio AS (
  SELECT * FROM (SELECT work_item_id, priority_id,
                        row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, priority_id DESC) AS rn
                 FROM work_items) t WHERE rn = 1
)
SELECT CAST(year(d) + CASE WHEN month(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(((month(d) + 6) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       p.priority_id, pr.description AS priority, count(*) AS completed
FROM done LEFT JOIN prio p USING (work_item_id) LEFT JOIN priorities pr ON pr.priority_id = p.priority_id
GROUP BY ALL
