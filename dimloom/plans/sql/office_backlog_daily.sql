WITH {fact},
days AS (
  SELECT f.work_item_id, f.start_ts, f.history_id, f.status_id, f.location_id, CAST(d AS DATE) AS day
  FROM fact f,
       LATERAL unnest(generate_series(CAST(f.start_ts AS DATE),
                                      COALESCE(CAST(f.end_ts AS DATE), DATE '2024-12-31'),
                                      INTERVAL 1 DAY)) AS g(d)
  WHERE CAST(f.start_ts AS DATE) <= DATE '2024-12-31'
),
cop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_item_id, day
                                               ORDER BY start_ts DESC, history_id DESC, status_id DESC) AS rk
                 FROM days) t WHERE rk = 1
)
SELECT c.day, c.location_id, o.office_name, count(*) AS open_items,
       count(*) FILTER (WHERE c.status_id = 4) AS on_hold, count(*) FILTER (WHERE c.status_id = 1) AS queued
FROM cop c LEFT JOIN offices o ON o.location_id = c.location_id
WHERE c.status_id NOT IN (3, 5)
GROUP BY c.day, c.location_id, o.office_name
