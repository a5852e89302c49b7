-- Flag columns with a negative value in a TCP flow, per capture.
SELECT capture_id, CAST(CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(fin_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END + CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(syn_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END + CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(rst_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END + CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(psh_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END + CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(ack_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END + CASE WHEN count_if(coalesce(protocol = 6, false) AND coalesce(urg_flag_cnt < 0, false)) > 0 THEN 1 ELSE 0 END AS INTEGER) AS tcp_flag_issues FROM flow_records GROUP BY capture_id
