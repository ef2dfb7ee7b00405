WITH iv AS (
  SELECT work_item_id, state_history_id AS id, min(start_date) AS s, max(end_date) AS e
  FROM state_history
  GROUP BY work_item_id, state_history_id
  HAVING min(start_date) IS NOT NULL
), ne AS (SELECT * FROM iv WHERE e IS NULL OR e > s)
SELECT a.work_item_id, a.id AS first_id, b.id AS second_id
FROM ne a JOIN ne b ON a.work_item_id = b.work_item_id AND a.id < b.id
WHERE a.s < COALESCE(b.e, TIMESTAMP '9999-12-31') AND b.s < COALESCE(a.e, TIMESTAMP '9999-12-31')
