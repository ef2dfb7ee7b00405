WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(((month(date) + 6) % 12) + 1 AS INTEGER) AS fiscal_month,
       CAST((((month(date) + 6) % 12)) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       CAST(year(date) + CASE WHEN month(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
FROM days
