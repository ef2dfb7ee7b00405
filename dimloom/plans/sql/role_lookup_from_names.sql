WITH f AS (SELECT lower(regexp_replace(role, ' +$', '')) AS role_name FROM staff_roles WHERE role IS NOT NULL)
SELECT role_name, CAST(row_number() OVER (ORDER BY role_name COLLATE "binary") AS INTEGER) AS role_number,
       count(*) AS role_ids, TIMESTAMP '2025-01-01 00:00:00' AS created_date, 'loader' AS created_by
FROM f GROUP BY role_name
