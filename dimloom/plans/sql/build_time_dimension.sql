WITH secs AS (
  SELECT DISTINCT s FROM (
    SELECT hour(start_date + INTERVAL 500 MILLISECOND) * 3600 + minute(start_date + INTERVAL 500 MILLISECOND) * 60
           + second(start_date + INTERVAL 500 MILLISECOND) AS s FROM state_history
    UNION ALL
    SELECT hour(end_date + INTERVAL 500 MILLISECOND) * 3600 + minute(end_date + INTERVAL 500 MILLISECOND) * 60
           + second(end_date + INTERVAL 500 MILLISECOND) AS s FROM state_history) t
  WHERE s IS NOT NULL
), parts AS (SELECT s // 3600 AS h, (s // 60) % 60 AS m, s % 60 AS sec FROM secs)
SELECT CAST(h * 10000 + m * 100 + sec AS INTEGER) AS time_key,
       printf('%02d:%02d:%02d', h, m, sec) AS time,
       CAST(CASE WHEN h IN (0, 12) THEN 12 WHEN h > 12 THEN h - 12 ELSE h END AS SMALLINT) AS hour12,
       CAST(h AS SMALLINT) AS hour24, CAST(m AS SMALLINT) AS minute_of_hour, CAST(sec AS SMALLINT) AS second_of_minute,
       CAST(h * 60 + m AS SMALLINT) AS elapsed_minutes, CAST((h * 60 + m) * 60 + sec AS INTEGER) AS elapsed_seconds,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       printf('%02d:%02d:%02d', h, m, sec) AS hhmmss
FROM parts
UNION ALL
SELECT -1, '23:59:59', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
