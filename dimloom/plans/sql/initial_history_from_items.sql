WITH items AS (SELECT work_item_id, min(start_date) AS start_date FROM work_items GROUP BY work_item_id)
SELECT row_number() OVER (ORDER BY work_item_id) AS state_history_id, work_item_id,
       CAST(left(CAST(abs(work_item_id) AS VARCHAR), 1) AS SMALLINT) AS status_id,
       CAST(left(CAST(abs(work_item_id) AS VARCHAR), 1) AS SMALLINT) AS location_id,
       start_date, CAST(NULL AS TIMESTAMP) AS end_date, CAST(NULL AS INTEGER) AS elapsed_days
FROM items
