WITH items AS (SELECT work_item_id, min(start_date) AS start_date FROM work_items GROUP BY work_item_id)
SELECT work_item_id, CAST(left(CAST(abs(work_item_id) AS VARCHAR), 1) AS SMALLINT) AS sla, start_date,
       start_date + to_days(CAST(left(CAST(abs(work_item_id) AS VARCHAR), 1) AS INTEGER)) AS target_date,
       CAST(work_item_id % 2 + 1 + CASE WHEN work_item_id >= 50 THEN 1 ELSE 0 END AS SMALLINT) AS priority_id
FROM items
