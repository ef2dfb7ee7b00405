SELECT state_history_id, count(*) AS deliveries, count(DISTINCT h) AS distinct_rows,
       count(*) - count(DISTINCT h) AS exact_repeats,
       count(DISTINCT (work_item_id, status_id, location_id, start_date, end_date, elapsed_days)) AS distinct_contents,
       count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM state_history h
GROUP BY state_history_id
