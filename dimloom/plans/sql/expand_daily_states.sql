WITH {fact}
SELECT work_item_id, start_ts, status_id, CAST(d AS DATE) AS day
FROM fact,
     LATERAL unnest(generate_series(CAST(start_ts AS DATE),
                                    COALESCE(CAST(end_ts AS DATE), DATE '2024-12-31'),
                                    INTERVAL 1 DAY)) AS g(d)
WHERE CAST(start_ts AS DATE) <= DATE '2024-12-31'
