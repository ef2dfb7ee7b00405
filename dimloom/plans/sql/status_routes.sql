WITH {fact},
step AS (SELECT * FROM fact WHERE prev_status_id IS DISTINCT FROM status_id),
route AS (
  SELECT work_item_id, list(status_id ORDER BY seq) AS path, epoch_us(max(start_ts)) - epoch_us(min(start_ts)) AS us FROM step GROUP BY 1
)
SELECT min(work_item_id) AS example_item, len(path)::BIGINT AS steps, path[-1] AS last_status_id, count(*) AS items,
       count(*) / (SELECT count(*) FROM route) AS share, avg(us / 86400e6) AS mean_days
FROM route GROUP BY path
