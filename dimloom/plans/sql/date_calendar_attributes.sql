WITH days AS (
  SELECT DISTINCT d AS date FROM (
    SELECT CAST(start_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history
    UNION ALL
    SELECT CAST(end_date + INTERVAL 500 MILLISECOND AS DATE) AS d FROM state_history) t
  WHERE d IS NOT NULL AND d BETWEEN DATE '1970-01-01' AND DATE '2050-12-30'
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(day(date) AS SMALLINT) AS day,
       CASE WHEN day(date) IN (1, 21, 31) THEN 'st' WHEN day(date) IN (2, 22) THEN 'nd'
            WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
       CAST(dayofweek(date) + 1 AS SMALLINT) AS weekday,
       dayname(date) AS week_day_name,
       upper(left(dayname(date), 3)) AS week_day_name_short,
       left(dayname(date), 1) AS week_day_first,
       CAST((day(date) - 1) // 7 + 1 AS SMALLINT) AS dow_in_month,
       CAST(dayofyear(date) AS SMALLINT) AS day_of_year,
       CAST(month(date) AS SMALLINT) AS month,
       monthname(date) AS month_name,
       upper(left(monthname(date), 3)) AS month_name_short,
       left(monthname(date), 1) AS month_first,
       CAST(quarter(date) AS SMALLINT) AS quarter,
       CASE quarter(date) WHEN 1 THEN 'First' WHEN 2 THEN 'Second' WHEN 3 THEN 'Third' ELSE 'Fourth' END AS quarter_name,
       CAST(year(date) AS INTEGER) AS year,
       lpad(CAST(month(date) AS VARCHAR), 2, '0') || CAST(year(date) AS VARCHAR) AS mmyyyy,
       upper(left(monthname(date), 3)) || CAST(year(date) AS VARCHAR) AS month_year,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM days
UNION ALL
SELECT -1, DATE '2050-12-31', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL
