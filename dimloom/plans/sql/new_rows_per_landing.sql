WITH c AS (
  SELECT (state_history_id, work_item_id, status_id, location_id, start_date, end_date, elapsed_days) AS content,
         landed_at, count(*) AS n
  FROM state_history GROUP BY ALL
), f AS (SELECT *, min(landed_at) OVER (PARTITION BY content) AS first_landed FROM c)
SELECT landed_at, sum(n) AS rows,
       count(*) FILTER (WHERE first_landed = landed_at) AS new_contents,
       count(*) FILTER (WHERE first_landed < landed_at) AS resent_contents,
       sum(n) - count(*) AS repeated_rows
FROM f GROUP BY landed_at
