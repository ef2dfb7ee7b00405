SELECT CAST(row_number() OVER (ORDER BY CAST(location_id AS VARCHAR)) AS BIGINT) AS location_sk,
       CAST(location_id AS VARCHAR) AS source_location_id, office_name, city,
       CAST(NULL AS VARCHAR) AS county, CAST(NULL AS VARCHAR) AS office_postcode,
       TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current
FROM offices
