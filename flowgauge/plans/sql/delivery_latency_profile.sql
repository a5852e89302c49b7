-- Per catalogued capture: delivered files, their copies, files received more
-- than once, files first received after the collection window, and hours
-- from the window's end to the first copies and the last copy.
WITH files AS (
    SELECT file_id, min(capture_id) AS capture_id,
           count(*) FILTER (WHERE line_no = 1) AS deliveries,
           min(received_at) FILTER (WHERE line_no = 1) AS first_received,
           max(received_at) FILTER (WHERE line_no = 1) AS last_received
    FROM capture_lines GROUP BY file_id
), per_file AS (
    SELECT f.capture_id, f.deliveries,
           (epoch_us(f.first_received) - epoch_us(c.collected_to)) / 3.6e9 AS first_h,
           (epoch_us(f.last_received) - epoch_us(c.collected_to)) / 3.6e9 AS last_h
    FROM files f JOIN captures c ON f.capture_id = c.capture_id
), per_capture AS (
    SELECT capture_id, count(*) AS files, sum(deliveries) AS deliveries,
           count(*) FILTER (WHERE deliveries > 1) AS redelivered_files,
           count(*) FILTER (WHERE first_h > 0) AS late_files,
           min(first_h) AS first_delivery_hours, avg(first_h) AS mean_first_delivery_hours,
           max(last_h) AS last_delivery_hours
    FROM per_file GROUP BY capture_id
)
SELECT c.capture_id,
       CAST(coalesce(p.files, 0) AS BIGINT) AS files,
       CAST(coalesce(p.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(coalesce(p.redelivered_files, 0) AS BIGINT) AS redelivered_files,
       CAST(coalesce(p.late_files, 0) AS BIGINT) AS late_files,
       p.first_delivery_hours, p.mean_first_delivery_hours, p.last_delivery_hours
FROM captures c LEFT JOIN per_capture p ON c.capture_id = p.capture_id
