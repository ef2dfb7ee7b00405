WITH {fact}
SELECT work_item_id, min(landed_at) AS first_landed
FROM work_items
WHERE work_item_id NOT IN (SELECT work_item_id FROM fact)
GROUP BY work_item_id
