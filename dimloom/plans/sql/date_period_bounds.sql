WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(date_trunc('year', date) AS DATE) AS first_of_year,
       make_date(year(date), 12, 31) AS last_of_year,
       CAST(date_trunc('quarter', date) AS DATE) AS first_of_quarter,
       CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_of_quarter,
       CAST(date_trunc('month', date) AS DATE) AS first_of_month,
       last_day(date) AS last_of_month,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS first_of_week,
       CAST(date - CAST(dayofweek(date) AS INTEGER) + 6 AS DATE) AS last_of_week
FROM days
