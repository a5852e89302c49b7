-- Advisory checks: worst missing share under 5%, attack packet rate over ten times benign.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS hi_flow_pkts_s, min(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS lo_flow_pkts_s FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_duration, f.syn_flag_cnt, f.label, CASE WHEN isnan(f.flow_pkts_s) THEN NULL WHEN f.flow_pkts_s = 'inf'::DOUBLE AND s.hi_flow_pkts_s IS NOT NULL THEN s.hi_flow_pkts_s WHEN f.flow_pkts_s = '-inf'::DOUBLE AND s.lo_flow_pkts_s IS NOT NULL THEN s.lo_flow_pkts_s ELSE f.flow_pkts_s END AS flow_pkts_s FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
m AS (SELECT capture_id, count_if(coalesce(contains(lower(label), 'ddos'), false)) AS na, count_if(coalesce(contains(lower(label), 'benign'), false)) AS nb,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN flow_pkts_s END) AS a1, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN flow_pkts_s END) AS b1,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN CAST(flow_duration AS DOUBLE) END) AS a2, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN CAST(flow_duration AS DOUBLE) END) AS b2,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN CAST(syn_flag_cnt AS DOUBLE) END) AS a3, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN CAST(syn_flag_cnt AS DOUBLE) END) AS b3
  FROM clamped GROUP BY capture_id),
t AS (SELECT capture_id, count(*) AS n, count_if((flow_id IS NULL)) AS flow_id, count_if((src_ip IS NULL)) AS src_ip, count_if((src_port IS NULL)) AS src_port, count_if((dst_ip IS NULL)) AS dst_ip, count_if((dst_port IS NULL)) AS dst_port, count_if((protocol IS NULL)) AS protocol, count_if((timestamp IS NULL)) AS timestamp, count_if((flow_duration IS NULL)) AS flow_duration, count_if((tot_fwd_pkts IS NULL)) AS tot_fwd_pkts, count_if((tot_bwd_pkts IS NULL)) AS tot_bwd_pkts, count_if((totlen_fwd_pkts IS NULL OR isnan(totlen_fwd_pkts))) AS totlen_fwd_pkts, count_if((totlen_bwd_pkts IS NULL OR isnan(totlen_bwd_pkts))) AS totlen_bwd_pkts, count_if((fwd_pkt_len_max IS NULL OR isnan(fwd_pkt_len_max))) AS fwd_pkt_len_max, count_if((fwd_pkt_len_min IS NULL OR isnan(fwd_pkt_len_min))) AS fwd_pkt_len_min, count_if((fwd_pkt_len_mean IS NULL OR isnan(fwd_pkt_len_mean))) AS fwd_pkt_len_mean, count_if((fwd_pkt_len_std IS NULL OR isnan(fwd_pkt_len_std))) AS fwd_pkt_len_std, count_if((bwd_pkt_len_max IS NULL OR isnan(bwd_pkt_len_max))) AS bwd_pkt_len_max, count_if((bwd_pkt_len_min IS NULL OR isnan(bwd_pkt_len_min))) AS bwd_pkt_len_min, count_if((bwd_pkt_len_mean IS NULL OR isnan(bwd_pkt_len_mean))) AS bwd_pkt_len_mean, count_if((bwd_pkt_len_std IS NULL OR isnan(bwd_pkt_len_std))) AS bwd_pkt_len_std, count_if((flow_byts_s IS NULL OR isnan(flow_byts_s))) AS flow_byts_s, count_if((flow_pkts_s IS NULL OR isnan(flow_pkts_s))) AS flow_pkts_s, count_if((flow_iat_mean IS NULL OR isnan(flow_iat_mean))) AS flow_iat_mean, count_if((flow_iat_std IS NULL OR isnan(flow_iat_std))) AS flow_iat_std, count_if((flow_iat_max IS NULL OR isnan(flow_iat_max))) AS flow_iat_max, count_if((flow_iat_min IS NULL OR isnan(flow_iat_min))) AS flow_iat_min, count_if((fwd_iat_tot IS NULL OR isnan(fwd_iat_tot))) AS fwd_iat_tot, count_if((fwd_iat_mean IS NULL OR isnan(fwd_iat_mean))) AS fwd_iat_mean, count_if((fwd_iat_std IS NULL OR isnan(fwd_iat_std))) AS fwd_iat_std, count_if((fwd_iat_max IS NULL OR isnan(fwd_iat_max))) AS fwd_iat_max, count_if((fwd_iat_min IS NULL OR isnan(fwd_iat_min))) AS fwd_iat_min, count_if((bwd_iat_tot IS NULL OR isnan(bwd_iat_tot))) AS bwd_iat_tot, count_if((bwd_iat_mean IS NULL OR isnan(bwd_iat_mean))) AS bwd_iat_mean, count_if((bwd_iat_std IS NULL OR isnan(bwd_iat_std))) AS bwd_iat_std, count_if((bwd_iat_max IS NULL OR isnan(bwd_iat_max))) AS bwd_iat_max, count_if((bwd_iat_min IS NULL OR isnan(bwd_iat_min))) AS bwd_iat_min, count_if((fwd_psh_flags IS NULL)) AS fwd_psh_flags, count_if((bwd_psh_flags IS NULL)) AS bwd_psh_flags, count_if((fwd_urg_flags IS NULL)) AS fwd_urg_flags, count_if((bwd_urg_flags IS NULL)) AS bwd_urg_flags, count_if((fwd_header_len IS NULL)) AS fwd_header_len, count_if((bwd_header_len IS NULL)) AS bwd_header_len, count_if((fwd_pkts_s IS NULL OR isnan(fwd_pkts_s))) AS fwd_pkts_s, count_if((bwd_pkts_s IS NULL OR isnan(bwd_pkts_s))) AS bwd_pkts_s, count_if((pkt_len_min IS NULL OR isnan(pkt_len_min))) AS pkt_len_min, count_if((pkt_len_max IS NULL OR isnan(pkt_len_max))) AS pkt_len_max, count_if((pkt_len_mean IS NULL OR isnan(pkt_len_mean))) AS pkt_len_mean, count_if((pkt_len_std IS NULL OR isnan(pkt_len_std))) AS pkt_len_std, count_if((pkt_len_var IS NULL OR isnan(pkt_len_var))) AS pkt_len_var, count_if((fin_flag_cnt IS NULL)) AS fin_flag_cnt, count_if((syn_flag_cnt IS NULL)) AS syn_flag_cnt, count_if((rst_flag_cnt IS NULL)) AS rst_flag_cnt, count_if((psh_flag_cnt IS NULL)) AS psh_flag_cnt, count_if((ack_flag_cnt IS NULL)) AS ack_flag_cnt, count_if((urg_flag_cnt IS NULL)) AS urg_flag_cnt, count_if((cwe_flag_count IS NULL)) AS cwe_flag_count, count_if((ece_flag_cnt IS NULL)) AS ece_flag_cnt, count_if((down_up_ratio IS NULL OR isnan(down_up_ratio))) AS down_up_ratio, count_if((pkt_size_avg IS NULL OR isnan(pkt_size_avg))) AS pkt_size_avg, count_if((fwd_seg_size_avg IS NULL OR isnan(fwd_seg_size_avg))) AS fwd_seg_size_avg, count_if((bwd_seg_size_avg IS NULL OR isnan(bwd_seg_size_avg))) AS bwd_seg_size_avg, count_if((fwd_byts_b_avg IS NULL OR isnan(fwd_byts_b_avg))) AS fwd_byts_b_avg, count_if((fwd_pkts_b_avg IS NULL OR isnan(fwd_pkts_b_avg))) AS fwd_pkts_b_avg, count_if((fwd_blk_rate_avg IS NULL OR isnan(fwd_blk_rate_avg))) AS fwd_blk_rate_avg, count_if((bwd_byts_b_avg IS NULL OR isnan(bwd_byts_b_avg))) AS bwd_byts_b_avg, count_if((bwd_pkts_b_avg IS NULL OR isnan(bwd_pkts_b_avg))) AS bwd_pkts_b_avg, count_if((bwd_blk_rate_avg IS NULL OR isnan(bwd_blk_rate_avg))) AS bwd_blk_rate_avg, count_if((subflow_fwd_pkts IS NULL)) AS subflow_fwd_pkts, count_if((subflow_fwd_byts IS NULL)) AS subflow_fwd_byts, count_if((subflow_bwd_pkts IS NULL)) AS subflow_bwd_pkts, count_if((subflow_bwd_byts IS NULL)) AS subflow_bwd_byts, count_if((init_fwd_win_byts IS NULL)) AS init_fwd_win_byts, count_if((init_bwd_win_byts IS NULL)) AS init_bwd_win_byts, count_if((fwd_act_data_pkts IS NULL)) AS fwd_act_data_pkts, count_if((fwd_seg_size_min IS NULL)) AS fwd_seg_size_min, count_if((active_mean IS NULL OR isnan(active_mean))) AS active_mean, count_if((active_std IS NULL OR isnan(active_std))) AS active_std, count_if((active_max IS NULL OR isnan(active_max))) AS active_max, count_if((active_min IS NULL OR isnan(active_min))) AS active_min, count_if((idle_mean IS NULL OR isnan(idle_mean))) AS idle_mean, count_if((idle_std IS NULL OR isnan(idle_std))) AS idle_std, count_if((idle_max IS NULL OR isnan(idle_max))) AS idle_max, count_if((idle_min IS NULL OR isnan(idle_min))) AS idle_min, count_if((label IS NULL)) AS label FROM flow_records GROUP BY capture_id),
u AS (UNPIVOT t ON flow_id, src_ip, src_port, dst_ip, dst_port, protocol, timestamp, flow_duration, tot_fwd_pkts, tot_bwd_pkts, totlen_fwd_pkts, totlen_bwd_pkts, fwd_pkt_len_max, fwd_pkt_len_min, fwd_pkt_len_mean, fwd_pkt_len_std, bwd_pkt_len_max, bwd_pkt_len_min, bwd_pkt_len_mean, bwd_pkt_len_std, flow_byts_s, flow_pkts_s, flow_iat_mean, flow_iat_std, flow_iat_max, flow_iat_min, fwd_iat_tot, fwd_iat_mean, fwd_iat_std, fwd_iat_max, fwd_iat_min, bwd_iat_tot, bwd_iat_mean, bwd_iat_std, bwd_iat_max, bwd_iat_min, fwd_psh_flags, bwd_psh_flags, fwd_urg_flags, bwd_urg_flags, fwd_header_len, bwd_header_len, fwd_pkts_s, bwd_pkts_s, pkt_len_min, pkt_len_max, pkt_len_mean, pkt_len_std, pkt_len_var, fin_flag_cnt, syn_flag_cnt, rst_flag_cnt, psh_flag_cnt, ack_flag_cnt, urg_flag_cnt, cwe_flag_count, ece_flag_cnt, down_up_ratio, pkt_size_avg, fwd_seg_size_avg, bwd_seg_size_avg, fwd_byts_b_avg, fwd_pkts_b_avg, fwd_blk_rate_avg, bwd_byts_b_avg, bwd_pkts_b_avg, bwd_blk_rate_avg, subflow_fwd_pkts, subflow_fwd_byts, subflow_bwd_pkts, subflow_bwd_byts, init_fwd_win_byts, init_bwd_win_byts, fwd_act_data_pkts, fwd_seg_size_min, active_mean, active_std, active_max, active_min, idle_mean, idle_std, idle_max, idle_min, label INTO NAME column_name VALUE k),
w AS (SELECT capture_id, max(round_even(CAST(CAST(k AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0) AS worst_missing_pct FROM u GROUP BY capture_id),
r AS (SELECT capture_id, CASE WHEN b1 IS NULL OR b1 <= 0 THEN (CASE WHEN a1 > 0 THEN 1000e0 ELSE 1e0 END) WHEN a1 IS NULL THEN NULL ELSE least(a1 / b1, 1000e0) END AS pkt_rate_ratio FROM m WHERE na > 0 AND nb > 0)
SELECT w.capture_id, w.worst_missing_pct, w.worst_missing_pct < 5e0 AS missing_ok, r.pkt_rate_ratio,
       coalesce(r.pkt_rate_ratio > 10e0, false) AS ratio_ok
FROM w LEFT JOIN r ON w.capture_id = r.capture_id
