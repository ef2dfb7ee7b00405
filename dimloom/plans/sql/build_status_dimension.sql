SELECT CAST(row_number() OVER (ORDER BY CAST(status_id AS VARCHAR)) AS BIGINT) AS status_sk,
       CAST(status_id AS VARCHAR) AS source_status_id, description AS status_name, description AS status_description,
       TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current
FROM statuses
