WITH {fact},
month AS (SELECT m::DATE AS month, (m - INTERVAL 1 DAY)::DATE AS eve, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS last_day
          FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)),
day AS (SELECT eve AS day FROM month UNION SELECT last_day FROM month),
held AS (
  SELECT day, work_item_id, status_id, location_id FROM fact JOIN day ON start_ts::DATE <= day AND (end_ts IS NULL OR end_ts::DATE >= day)
  QUALIFY row_number() OVER (PARTITION BY day, work_item_id ORDER BY start_ts DESC, history_id DESC) = 1
),
open AS (SELECT * FROM held WHERE status_id IN (1, 2, 4)),
born AS (SELECT work_item_id, min(start_ts)::DATE AS first_day FROM fact GROUP BY 1),
pair AS (
  SELECT month, last_day, coalesce(a.work_item_id, b.work_item_id) AS work_item_id, a.location_id AS l0, b.location_id AS l1
  FROM (SELECT * FROM month JOIN open ON day = eve) a FULL JOIN (SELECT * FROM month JOIN open ON day = last_day) b USING (month, last_day, work_item_id)
),
fate AS (
  SELECT p.*, first_day, (SELECT arg_max(status_id, (start_ts, history_id)) FROM fact f WHERE f.work_item_id = p.work_item_id AND f.start_ts::DATE <= p.last_day) AS last_status
  FROM pair p JOIN born USING (work_item_id)
),
side AS (
  SELECT month, l0 AS location_id, 1 AS opening, 0 AS new_items, 0 AS moved_in, 0 AS reopened, (l1 IS NOT NULL AND l1 <> l0)::INT AS moved_out,
         (l1 IS NULL AND last_status = 3)::INT AS done, (l1 IS NULL AND last_status = 5)::INT AS withdrawn, (l1 IS NULL AND last_status NOT IN (3, 5))::INT AS lapsed, 0 AS closing
  FROM fate WHERE l0 IS NOT NULL
  UNION ALL
  SELECT month, l1, 0, (l0 IS NULL AND first_day >= month)::INT, (l0 IS NOT NULL AND l1 <> l0)::INT, (l0 IS NULL AND first_day < month)::INT, 0, 0, 0, 0, 1
  FROM fate WHERE l1 IS NOT NULL
)
SELECT month, location_id, sum(opening)::BIGINT AS opening, sum(new_items)::BIGINT AS new_items, sum(moved_in)::BIGINT AS moved_in, sum(reopened)::BIGINT AS reopened,
       sum(moved_out)::BIGINT AS moved_out, sum(done)::BIGINT AS done, sum(withdrawn)::BIGINT AS withdrawn, sum(lapsed)::BIGINT AS lapsed, sum(closing)::BIGINT AS closing
FROM side GROUP BY 1, 2
