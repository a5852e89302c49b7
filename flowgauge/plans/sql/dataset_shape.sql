-- Row and column counts per capture.
SELECT f.capture_id, c.dataset_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(84 AS BIGINT) AS total_columns
FROM flow_records f LEFT JOIN captures c ON f.capture_id = c.capture_id GROUP BY f.capture_id, c.dataset_name
