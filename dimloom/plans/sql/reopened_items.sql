WITH {fact},
done AS (SELECT work_item_id, min(start_ts) AS first_done_ts FROM fact WHERE status_id = 3 GROUP BY work_item_id)
SELECT f.work_item_id, d.first_done_ts,
       min(f.start_ts) FILTER (WHERE f.start_ts > d.first_done_ts) AS reopened_ts,
       count(*) FILTER (WHERE f.prev_status_id = 3) AS reopenings
FROM fact f JOIN done d ON f.work_item_id = d.work_item_id
WHERE f.status_id = 2
GROUP BY f.work_item_id, d.first_done_ts
HAVING min(f.start_ts) FILTER (WHERE f.start_ts > d.first_done_ts) IS NOT NULL
