WITH l AS (
  SELECT * FROM work_items
  QUALIFY row_number() OVER (PARTITION BY work_item_id ORDER BY landed_at DESC, completed_date DESC NULLS LAST,
    target_date DESC NULLS LAST, start_date DESC NULLS LAST, sla DESC NULLS LAST) = 1
),
d AS (
  SELECT work_item_id, sla, completed_date::DATE - start_date::DATE AS calendar_days,
         len(list_filter(generate_series(start_date::DATE + 1, completed_date::DATE, INTERVAL 1 DAY),
                         lambda x: isodow(x) < 6 AND NOT (month(x) = 12 AND day(x) = 25))) AS working_days
  FROM l WHERE completed_date >= start_date
)
SELECT work_item_id, sla, calendar_days, working_days, working_days > sla AS breached FROM d
