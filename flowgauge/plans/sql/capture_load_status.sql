-- Every catalogued capture: flow row count and whether it loaded.
SELECT c.capture_id, c.dataset_name, c.dataset_type, CAST(coalesce(f.n, 0) AS BIGINT) AS row_count, coalesce(f.n, 0) > 0 AS loaded
FROM captures c LEFT JOIN (SELECT capture_id, count(*) AS n FROM flow_records GROUP BY capture_id) f ON c.capture_id = f.capture_id
