-- Share of TCP flows whose flag count is non-negative, per capture and flag.
SELECT capture_id, flag_column, tcp_rows, valid_rows, CASE WHEN tcp_rows > 0 THEN CAST(valid_rows AS DOUBLE) / tcp_rows END AS valid_share FROM (SELECT capture_id, 'fin_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(fin_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'syn_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(syn_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'rst_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(rst_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'psh_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(psh_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'ack_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(ack_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'urg_flag_cnt' AS flag_column, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(urg_flag_cnt >= 0, false)) AS BIGINT) AS valid_rows FROM flow_records GROUP BY capture_id)
