WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) - 2020 AS INTEGER) AS current_year,
       CAST((year(date) * 4 + quarter(date)) - (2020 * 4 + 2) AS INTEGER) AS current_quarter,
       CAST((year(date) * 12 + month(date)) - (2020 * 12 + 6) AS INTEGER) AS current_month,
       CAST(((date - CAST(dayofweek(date) AS INTEGER)) - DATE '2020-06-14') // 7 AS INTEGER) AS current_week,
       CAST(date - DATE '2020-06-15' AS INTEGER) AS current_day
FROM days
