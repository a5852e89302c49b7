-- Infinities per capture and double column, before and after clamping.
SELECT capture_id, column_name, raw AS infinite_raw, CAST(CASE WHEN fin = 0 THEN raw ELSE 0 END AS BIGINT) AS infinite_after_clamp
FROM (SELECT capture_id, 'totlen_fwd_pkts' AS column_name, CAST(count_if(isinf(totlen_fwd_pkts)) AS BIGINT) AS raw, CAST(count_if(isfinite(totlen_fwd_pkts)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'totlen_bwd_pkts' AS column_name, CAST(count_if(isinf(totlen_bwd_pkts)) AS BIGINT) AS raw, CAST(count_if(isfinite(totlen_bwd_pkts)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkt_len_max' AS column_name, CAST(count_if(isinf(fwd_pkt_len_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkt_len_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkt_len_min' AS column_name, CAST(count_if(isinf(fwd_pkt_len_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkt_len_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkt_len_mean' AS column_name, CAST(count_if(isinf(fwd_pkt_len_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkt_len_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkt_len_std' AS column_name, CAST(count_if(isinf(fwd_pkt_len_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkt_len_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkt_len_max' AS column_name, CAST(count_if(isinf(bwd_pkt_len_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkt_len_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkt_len_min' AS column_name, CAST(count_if(isinf(bwd_pkt_len_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkt_len_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkt_len_mean' AS column_name, CAST(count_if(isinf(bwd_pkt_len_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkt_len_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkt_len_std' AS column_name, CAST(count_if(isinf(bwd_pkt_len_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkt_len_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_byts_s' AS column_name, CAST(count_if(isinf(flow_byts_s)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_byts_s)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_pkts_s' AS column_name, CAST(count_if(isinf(flow_pkts_s)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_pkts_s)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_iat_mean' AS column_name, CAST(count_if(isinf(flow_iat_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_iat_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_iat_std' AS column_name, CAST(count_if(isinf(flow_iat_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_iat_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_iat_max' AS column_name, CAST(count_if(isinf(flow_iat_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_iat_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'flow_iat_min' AS column_name, CAST(count_if(isinf(flow_iat_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(flow_iat_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_iat_tot' AS column_name, CAST(count_if(isinf(fwd_iat_tot)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_iat_tot)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_iat_mean' AS column_name, CAST(count_if(isinf(fwd_iat_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_iat_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_iat_std' AS column_name, CAST(count_if(isinf(fwd_iat_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_iat_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_iat_max' AS column_name, CAST(count_if(isinf(fwd_iat_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_iat_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_iat_min' AS column_name, CAST(count_if(isinf(fwd_iat_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_iat_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_iat_tot' AS column_name, CAST(count_if(isinf(bwd_iat_tot)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_iat_tot)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_iat_mean' AS column_name, CAST(count_if(isinf(bwd_iat_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_iat_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_iat_std' AS column_name, CAST(count_if(isinf(bwd_iat_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_iat_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_iat_max' AS column_name, CAST(count_if(isinf(bwd_iat_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_iat_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_iat_min' AS column_name, CAST(count_if(isinf(bwd_iat_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_iat_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkts_s' AS column_name, CAST(count_if(isinf(fwd_pkts_s)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkts_s)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkts_s' AS column_name, CAST(count_if(isinf(bwd_pkts_s)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkts_s)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_len_min' AS column_name, CAST(count_if(isinf(pkt_len_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_len_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_len_max' AS column_name, CAST(count_if(isinf(pkt_len_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_len_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_len_mean' AS column_name, CAST(count_if(isinf(pkt_len_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_len_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_len_std' AS column_name, CAST(count_if(isinf(pkt_len_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_len_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_len_var' AS column_name, CAST(count_if(isinf(pkt_len_var)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_len_var)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'down_up_ratio' AS column_name, CAST(count_if(isinf(down_up_ratio)) AS BIGINT) AS raw, CAST(count_if(isfinite(down_up_ratio)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'pkt_size_avg' AS column_name, CAST(count_if(isinf(pkt_size_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(pkt_size_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_seg_size_avg' AS column_name, CAST(count_if(isinf(fwd_seg_size_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_seg_size_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_seg_size_avg' AS column_name, CAST(count_if(isinf(bwd_seg_size_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_seg_size_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_byts_b_avg' AS column_name, CAST(count_if(isinf(fwd_byts_b_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_byts_b_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_pkts_b_avg' AS column_name, CAST(count_if(isinf(fwd_pkts_b_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_pkts_b_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'fwd_blk_rate_avg' AS column_name, CAST(count_if(isinf(fwd_blk_rate_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(fwd_blk_rate_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_byts_b_avg' AS column_name, CAST(count_if(isinf(bwd_byts_b_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_byts_b_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_pkts_b_avg' AS column_name, CAST(count_if(isinf(bwd_pkts_b_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_pkts_b_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'bwd_blk_rate_avg' AS column_name, CAST(count_if(isinf(bwd_blk_rate_avg)) AS BIGINT) AS raw, CAST(count_if(isfinite(bwd_blk_rate_avg)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'active_mean' AS column_name, CAST(count_if(isinf(active_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(active_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'active_std' AS column_name, CAST(count_if(isinf(active_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(active_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'active_max' AS column_name, CAST(count_if(isinf(active_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(active_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'active_min' AS column_name, CAST(count_if(isinf(active_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(active_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'idle_mean' AS column_name, CAST(count_if(isinf(idle_mean)) AS BIGINT) AS raw, CAST(count_if(isfinite(idle_mean)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'idle_std' AS column_name, CAST(count_if(isinf(idle_std)) AS BIGINT) AS raw, CAST(count_if(isfinite(idle_std)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'idle_max' AS column_name, CAST(count_if(isinf(idle_max)) AS BIGINT) AS raw, CAST(count_if(isfinite(idle_max)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id UNION ALL SELECT capture_id, 'idle_min' AS column_name, CAST(count_if(isinf(idle_min)) AS BIGINT) AS raw, CAST(count_if(isfinite(idle_min)) AS BIGINT) AS fin FROM flow_records GROUP BY capture_id) WHERE raw > 0
