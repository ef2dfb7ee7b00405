WITH ids AS (SELECT DISTINCT staff_id FROM staff_employees WHERE staff_id IS NOT NULL),
r AS (SELECT staff_id, row_number() OVER (ORDER BY staff_id) AS rk, count(*) OVER () AS n FROM ids)
SELECT staff_id FROM r WHERE rk <= ceil(n * 49 / 100.0)
