-- Two-sample Kolmogorov-Smirnov distance of every numeric column between underwater captures and their baselines.
WITH v AS (UNPIVOT (SELECT capture_id, CAST(COLUMNS(* EXCLUDE (capture_id, flow_id, src_ip, dst_ip, timestamp, label)) AS DOUBLE) FROM flow_records)
           ON COLUMNS(* EXCLUDE (capture_id)) INTO NAME column_name VALUE v),
p AS (SELECT capture_id, baseline_capture_id FROM captures WHERE contains(dataset_type, 'IoUT') OR contains(dataset_type, 'Underwater')),
n AS (SELECT p.capture_id, baseline_capture_id, column_name, v, count_if(v.capture_id = p.capture_id) AS a, count_if(v.capture_id = baseline_capture_id) AS b
      FROM p JOIN v ON v.capture_id = p.capture_id OR v.capture_id = baseline_capture_id WHERE isfinite(v) GROUP BY ALL),
s AS (SELECT *, sum(a) OVER upto AS a_upto, sum(b) OVER upto AS b_upto, sum(a) OVER whole AS a_all, sum(b) OVER whole AS b_all FROM n
      WINDOW whole AS (PARTITION BY capture_id, baseline_capture_id, column_name), upto AS (PARTITION BY capture_id, baseline_capture_id, column_name ORDER BY v))
SELECT capture_id, baseline_capture_id, column_name, CAST(a_all AS BIGINT) AS value_count, CAST(b_all AS BIGINT) AS baseline_value_count,
       max(abs(a_upto / a_all - b_upto / b_all)) AS ks_distance
FROM s WHERE a_all > 0 AND b_all > 0 GROUP BY ALL
