WITH {fact}
SELECT work_item_id,
       count(*) FILTER (WHERE prev_location_id IS NOT NULL AND prev_location_id <> location_id) AS moves,
       count(DISTINCT location_id) AS offices,
       max(location_id) FILTER (WHERE is_current) AS last_location_id
FROM fact
GROUP BY work_item_id
HAVING count(*) FILTER (WHERE prev_location_id IS NOT NULL AND prev_location_id <> location_id) > 0
