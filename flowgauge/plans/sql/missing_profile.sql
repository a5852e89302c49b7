-- Missing (NULL or NaN) values per capture and exporter column.
WITH t AS (
  SELECT capture_id, count(*) AS n, CAST(count_if((flow_id IS NULL)) AS BIGINT) AS flow_id, CAST(count_if((src_ip IS NULL)) AS BIGINT) AS src_ip, CAST(count_if((src_port IS NULL)) AS BIGINT) AS src_port, CAST(count_if((dst_ip IS NULL)) AS BIGINT) AS dst_ip, CAST(count_if((dst_port IS NULL)) AS BIGINT) AS dst_port, CAST(count_if((protocol IS NULL)) AS BIGINT) AS protocol, CAST(count_if((timestamp IS NULL)) AS BIGINT) AS timestamp, CAST(count_if((flow_duration IS NULL)) AS BIGINT) AS flow_duration, CAST(count_if((tot_fwd_pkts IS NULL)) AS BIGINT) AS tot_fwd_pkts, CAST(count_if((tot_bwd_pkts IS NULL)) AS BIGINT) AS tot_bwd_pkts, CAST(count_if((totlen_fwd_pkts IS NULL OR isnan(totlen_fwd_pkts))) AS BIGINT) AS totlen_fwd_pkts, CAST(count_if((totlen_bwd_pkts IS NULL OR isnan(totlen_bwd_pkts))) AS BIGINT) AS totlen_bwd_pkts, CAST(count_if((fwd_pkt_len_max IS NULL OR isnan(fwd_pkt_len_max))) AS BIGINT) AS fwd_pkt_len_max, CAST(count_if((fwd_pkt_len_min IS NULL OR isnan(fwd_pkt_len_min))) AS BIGINT) AS fwd_pkt_len_min, CAST(count_if((fwd_pkt_len_mean IS NULL OR isnan(fwd_pkt_len_mean))) AS BIGINT) AS fwd_pkt_len_mean, CAST(count_if((fwd_pkt_len_std IS NULL OR isnan(fwd_pkt_len_std))) AS BIGINT) AS fwd_pkt_len_std, CAST(count_if((bwd_pkt_len_max IS NULL OR isnan(bwd_pkt_len_max))) AS BIGINT) AS bwd_pkt_len_max, CAST(count_if((bwd_pkt_len_min IS NULL OR isnan(bwd_pkt_len_min))) AS BIGINT) AS bwd_pkt_len_min, CAST(count_if((bwd_pkt_len_mean IS NULL OR isnan(bwd_pkt_len_mean))) AS BIGINT) AS bwd_pkt_len_mean, CAST(count_if((bwd_pkt_len_std IS NULL OR isnan(bwd_pkt_len_std))) AS BIGINT) AS bwd_pkt_len_std, CAST(count_if((flow_byts_s IS NULL OR isnan(flow_byts_s))) AS BIGINT) AS flow_byts_s, CAST(count_if((flow_pkts_s IS NULL OR isnan(flow_pkts_s))) AS BIGINT) AS flow_pkts_s, CAST(count_if((flow_iat_mean IS NULL OR isnan(flow_iat_mean))) AS BIGINT) AS flow_iat_mean, CAST(count_if((flow_iat_std IS NULL OR isnan(flow_iat_std))) AS BIGINT) AS flow_iat_std, CAST(count_if((flow_iat_max IS NULL OR isnan(flow_iat_max))) AS BIGINT) AS flow_iat_max, CAST(count_if((flow_iat_min IS NULL OR isnan(flow_iat_min))) AS BIGINT) AS flow_iat_min, CAST(count_if((fwd_iat_tot IS NULL OR isnan(fwd_iat_tot))) AS BIGINT) AS fwd_iat_tot, CAST(count_if((fwd_iat_mean IS NULL OR isnan(fwd_iat_mean))) AS BIGINT) AS fwd_iat_mean, CAST(count_if((fwd_iat_std IS NULL OR isnan(fwd_iat_std))) AS BIGINT) AS fwd_iat_std, CAST(count_if((fwd_iat_max IS NULL OR isnan(fwd_iat_max))) AS BIGINT) AS fwd_iat_max, CAST(count_if((fwd_iat_min IS NULL OR isnan(fwd_iat_min))) AS BIGINT) AS fwd_iat_min, CAST(count_if((bwd_iat_tot IS NULL OR isnan(bwd_iat_tot))) AS BIGINT) AS bwd_iat_tot, CAST(count_if((bwd_iat_mean IS NULL OR isnan(bwd_iat_mean))) AS BIGINT) AS bwd_iat_mean, CAST(count_if((bwd_iat_std IS NULL OR isnan(bwd_iat_std))) AS BIGINT) AS bwd_iat_std, CAST(count_if((bwd_iat_max IS NULL OR isnan(bwd_iat_max))) AS BIGINT) AS bwd_iat_max, CAST(count_if((bwd_iat_min IS NULL OR isnan(bwd_iat_min))) AS BIGINT) AS bwd_iat_min, CAST(count_if((fwd_psh_flags IS NULL)) AS BIGINT) AS fwd_psh_flags, CAST(count_if((bwd_psh_flags IS NULL)) AS BIGINT) AS bwd_psh_flags, CAST(count_if((fwd_urg_flags IS NULL)) AS BIGINT) AS fwd_urg_flags, CAST(count_if((bwd_urg_flags IS NULL)) AS BIGINT) AS bwd_urg_flags, CAST(count_if((fwd_header_len IS NULL)) AS BIGINT) AS fwd_header_len, CAST(count_if((bwd_header_len IS NULL)) AS BIGINT) AS bwd_header_len, CAST(count_if((fwd_pkts_s IS NULL OR isnan(fwd_pkts_s))) AS BIGINT) AS fwd_pkts_s, CAST(count_if((bwd_pkts_s IS NULL OR isnan(bwd_pkts_s))) AS BIGINT) AS bwd_pkts_s, CAST(count_if((pkt_len_min IS NULL OR isnan(pkt_len_min))) AS BIGINT) AS pkt_len_min, CAST(count_if((pkt_len_max IS NULL OR isnan(pkt_len_max))) AS BIGINT) AS pkt_len_max, CAST(count_if((pkt_len_mean IS NULL OR isnan(pkt_len_mean))) AS BIGINT) AS pkt_len_mean, CAST(count_if((pkt_len_std IS NULL OR isnan(pkt_len_std))) AS BIGINT) AS pkt_len_std, CAST(count_if((pkt_len_var IS NULL OR isnan(pkt_len_var))) AS BIGINT) AS pkt_len_var, CAST(count_if((fin_flag_cnt IS NULL)) AS BIGINT) AS fin_flag_cnt, CAST(count_if((syn_flag_cnt IS NULL)) AS BIGINT) AS syn_flag_cnt, CAST(count_if((rst_flag_cnt IS NULL)) AS BIGINT) AS rst_flag_cnt, CAST(count_if((psh_flag_cnt IS NULL)) AS BIGINT) AS psh_flag_cnt, CAST(count_if((ack_flag_cnt IS NULL)) AS BIGINT) AS ack_flag_cnt, CAST(count_if((urg_flag_cnt IS NULL)) AS BIGINT) AS urg_flag_cnt, CAST(count_if((cwe_flag_count IS NULL)) AS BIGINT) AS cwe_flag_count, CAST(count_if((ece_flag_cnt IS NULL)) AS BIGINT) AS ece_flag_cnt, CAST(count_if((down_up_ratio IS NULL OR isnan(down_up_ratio))) AS BIGINT) AS down_up_ratio, CAST(count_if((pkt_size_avg IS NULL OR isnan(pkt_size_avg))) AS BIGINT) AS pkt_size_avg, CAST(count_if((fwd_seg_size_avg IS NULL OR isnan(fwd_seg_size_avg))) AS BIGINT) AS fwd_seg_size_avg, CAST(count_if((bwd_seg_size_avg IS NULL OR isnan(bwd_seg_size_avg))) AS BIGINT) AS bwd_seg_size_avg, CAST(count_if((fwd_byts_b_avg IS NULL OR isnan(fwd_byts_b_avg))) AS BIGINT) AS fwd_byts_b_avg, CAST(count_if((fwd_pkts_b_avg IS NULL OR isnan(fwd_pkts_b_avg))) AS BIGINT) AS fwd_pkts_b_avg, CAST(count_if((fwd_blk_rate_avg IS NULL OR isnan(fwd_blk_rate_avg))) AS BIGINT) AS fwd_blk_rate_avg, CAST(count_if((bwd_byts_b_avg IS NULL OR isnan(bwd_byts_b_avg))) AS BIGINT) AS bwd_byts_b_avg, CAST(count_if((bwd_pkts_b_avg IS NULL OR isnan(bwd_pkts_b_avg))) AS BIGINT) AS bwd_pkts_b_avg, CAST(count_if((bwd_blk_rate_avg IS NULL OR isnan(bwd_blk_rate_avg))) AS BIGINT) AS bwd_blk_rate_avg, CAST(count_if((subflow_fwd_pkts IS NULL)) AS BIGINT) AS subflow_fwd_pkts, CAST(count_if((subflow_fwd_byts IS NULL)) AS BIGINT) AS subflow_fwd_byts, CAST(count_if((subflow_bwd_pkts IS NULL)) AS BIGINT) AS subflow_bwd_pkts, CAST(count_if((subflow_bwd_byts IS NULL)) AS BIGINT) AS subflow_bwd_byts, CAST(count_if((init_fwd_win_byts IS NULL)) AS BIGINT) AS init_fwd_win_byts, CAST(count_if((init_bwd_win_byts IS NULL)) AS BIGINT) AS init_bwd_win_byts, CAST(count_if((fwd_act_data_pkts IS NULL)) AS BIGINT) AS fwd_act_data_pkts, CAST(count_if((fwd_seg_size_min IS NULL)) AS BIGINT) AS fwd_seg_size_min, CAST(count_if((active_mean IS NULL OR isnan(active_mean))) AS BIGINT) AS active_mean, CAST(count_if((active_std IS NULL OR isnan(active_std))) AS BIGINT) AS active_std, CAST(count_if((active_max IS NULL OR isnan(active_max))) AS BIGINT) AS active_max, CAST(count_if((active_min IS NULL OR isnan(active_min))) AS BIGINT) AS active_min, CAST(count_if((idle_mean IS NULL OR isnan(idle_mean))) AS BIGINT) AS idle_mean, CAST(count_if((idle_std IS NULL OR isnan(idle_std))) AS BIGINT) AS idle_std, CAST(count_if((idle_max IS NULL OR isnan(idle_max))) AS BIGINT) AS idle_max, CAST(count_if((idle_min IS NULL OR isnan(idle_min))) AS BIGINT) AS idle_min, CAST(count_if((label IS NULL)) AS BIGINT) AS label
  FROM flow_records GROUP BY capture_id),
u AS (UNPIVOT t ON flow_id, src_ip, src_port, dst_ip, dst_port, protocol, timestamp, flow_duration, tot_fwd_pkts, tot_bwd_pkts, totlen_fwd_pkts, totlen_bwd_pkts, fwd_pkt_len_max, fwd_pkt_len_min, fwd_pkt_len_mean, fwd_pkt_len_std, bwd_pkt_len_max, bwd_pkt_len_min, bwd_pkt_len_mean, bwd_pkt_len_std, flow_byts_s, flow_pkts_s, flow_iat_mean, flow_iat_std, flow_iat_max, flow_iat_min, fwd_iat_tot, fwd_iat_mean, fwd_iat_std, fwd_iat_max, fwd_iat_min, bwd_iat_tot, bwd_iat_mean, bwd_iat_std, bwd_iat_max, bwd_iat_min, fwd_psh_flags, bwd_psh_flags, fwd_urg_flags, bwd_urg_flags, fwd_header_len, bwd_header_len, fwd_pkts_s, bwd_pkts_s, pkt_len_min, pkt_len_max, pkt_len_mean, pkt_len_std, pkt_len_var, fin_flag_cnt, syn_flag_cnt, rst_flag_cnt, psh_flag_cnt, ack_flag_cnt, urg_flag_cnt, cwe_flag_count, ece_flag_cnt, down_up_ratio, pkt_size_avg, fwd_seg_size_avg, bwd_seg_size_avg, fwd_byts_b_avg, fwd_pkts_b_avg, fwd_blk_rate_avg, bwd_byts_b_avg, bwd_pkts_b_avg, bwd_blk_rate_avg, subflow_fwd_pkts, subflow_fwd_byts, subflow_bwd_pkts, subflow_bwd_byts, init_fwd_win_byts, init_bwd_win_byts, fwd_act_data_pkts, fwd_seg_size_min, active_mean, active_std, active_max, active_min, idle_mean, idle_std, idle_max, idle_min, label INTO NAME column_name VALUE missing_count)
SELECT capture_id, column_name, CAST(missing_count AS BIGINT) AS missing_count,
       round_even(CAST(CAST(missing_count AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 AS missing_pct
FROM u
