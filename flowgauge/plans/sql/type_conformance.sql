-- Checked columns that would load with another type.
SELECT * FROM (SELECT capture_id, 'flow_id' AS column_name, CASE WHEN count(flow_id) = 0 THEN 'double' ELSE 'string' END AS actual_type, 'string' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'src_ip' AS column_name, CASE WHEN count(src_ip) = 0 THEN 'double' ELSE 'string' END AS actual_type, 'string' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'dst_ip' AS column_name, CASE WHEN count(dst_ip) = 0 THEN 'double' ELSE 'string' END AS actual_type, 'string' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'label' AS column_name, CASE WHEN count(label) = 0 THEN 'double' ELSE 'string' END AS actual_type, 'string' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'protocol' AS column_name, CASE WHEN count(protocol) = 0 OR count_if(protocol IS NULL) > 0 THEN 'double' ELSE 'bigint' END AS actual_type, 'bigint' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_duration' AS column_name, CASE WHEN count(flow_duration) = 0 OR count_if(flow_duration IS NULL) > 0 THEN 'double' ELSE 'bigint' END AS actual_type, 'bigint' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'tot_fwd_pkts' AS column_name, CASE WHEN count(tot_fwd_pkts) = 0 OR count_if(tot_fwd_pkts IS NULL) > 0 THEN 'double' ELSE 'bigint' END AS actual_type, 'bigint' AS expected_type FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'tot_bwd_pkts' AS column_name, CASE WHEN count(tot_bwd_pkts) = 0 OR count_if(tot_bwd_pkts IS NULL) > 0 THEN 'double' ELSE 'bigint' END AS actual_type, 'bigint' AS expected_type FROM flow_records GROUP BY capture_id) WHERE actual_type <> expected_type
