WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) + 1 - 2) // 7 + 1 AS SMALLINT) AS week_of_year,
       CAST((day(date) + dayofweek(date_trunc('month', date)) + 1 - 2) // 7 + 1 AS SMALLINT) AS week_of_month
FROM days
