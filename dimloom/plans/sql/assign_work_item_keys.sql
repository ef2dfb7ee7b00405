SELECT work_item_id, CAST(work_item_id AS VARCHAR) AS source_work_item_id,
       CAST(1000 + row_number() OVER (ORDER BY work_item_id) AS BIGINT) AS work_item_sk
FROM (SELECT DISTINCT work_item_id FROM work_items) t
