WITH {fact}
SELECT prev_status_id AS from_status_id, status_id AS to_status_id, count(*) AS transitions,
       count(DISTINCT work_item_id) AS items
FROM fact
WHERE prev_status_id IS NOT NULL
GROUP BY prev_status_id, status_id
