WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       (month(date) = 12 AND day(date) = 25) AS is_holiday,
       CASE WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas' END AS holiday_name,
       CASE WHEN month(date) = 2 AND day(date) = 14 THEN 'Valentines Day' END AS special_days
FROM days
