-- Rows repeating an earlier row (all columns, NULL equals NULL) after clamping.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS hi_totlen_fwd_pkts, min(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS lo_totlen_fwd_pkts, max(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS hi_totlen_bwd_pkts, min(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS lo_totlen_bwd_pkts, max(CASE WHEN isfinite(fwd_pkt_len_max) THEN fwd_pkt_len_max END) AS hi_fwd_pkt_len_max, min(CASE WHEN isfinite(fwd_pkt_len_max) THEN fwd_pkt_len_max END) AS lo_fwd_pkt_len_max, max(CASE WHEN isfinite(fwd_pkt_len_min) THEN fwd_pkt_len_min END) AS hi_fwd_pkt_len_min, min(CASE WHEN isfinite(fwd_pkt_len_min) THEN fwd_pkt_len_min END) AS lo_fwd_pkt_len_min, max(CASE WHEN isfinite(fwd_pkt_len_mean) THEN fwd_pkt_len_mean END) AS hi_fwd_pkt_len_mean, min(CASE WHEN isfinite(fwd_pkt_len_mean) THEN fwd_pkt_len_mean END) AS lo_fwd_pkt_len_mean, max(CASE WHEN isfinite(fwd_pkt_len_std) THEN fwd_pkt_len_std END) AS hi_fwd_pkt_len_std, min(CASE WHEN isfinite(fwd_pkt_len_std) THEN fwd_pkt_len_std END) AS lo_fwd_pkt_len_std, max(CASE WHEN isfinite(bwd_pkt_len_max) THEN bwd_pkt_len_max END) AS hi_bwd_pkt_len_max, min(CASE WHEN isfinite(bwd_pkt_len_max) THEN bwd_pkt_len_max END) AS lo_bwd_pkt_len_max, max(CASE WHEN isfinite(bwd_pkt_len_min) THEN bwd_pkt_len_min END) AS hi_bwd_pkt_len_min, min(CASE WHEN isfinite(bwd_pkt_len_min) THEN bwd_pkt_len_min END) AS lo_bwd_pkt_len_min, max(CASE WHEN isfinite(bwd_pkt_len_mean) THEN bwd_pkt_len_mean END) AS hi_bwd_pkt_len_mean, min(CASE WHEN isfinite(bwd_pkt_len_mean) THEN bwd_pkt_len_mean END) AS lo_bwd_pkt_len_mean, max(CASE WHEN isfinite(bwd_pkt_len_std) THEN bwd_pkt_len_std END) AS hi_bwd_pkt_len_std, min(CASE WHEN isfinite(bwd_pkt_len_std) THEN bwd_pkt_len_std END) AS lo_bwd_pkt_len_std, max(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS hi_flow_byts_s, min(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS lo_flow_byts_s, max(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS hi_flow_pkts_s, min(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS lo_flow_pkts_s, max(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS hi_flow_iat_mean, min(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS lo_flow_iat_mean, max(CASE WHEN isfinite(flow_iat_std) THEN flow_iat_std END) AS hi_flow_iat_std, min(CASE WHEN isfinite(flow_iat_std) THEN flow_iat_std END) AS lo_flow_iat_std, max(CASE WHEN isfinite(flow_iat_max) THEN flow_iat_max END) AS hi_flow_iat_max, min(CASE WHEN isfinite(flow_iat_max) THEN flow_iat_max END) AS lo_flow_iat_max, max(CASE WHEN isfinite(flow_iat_min) THEN flow_iat_min END) AS hi_flow_iat_min, min(CASE WHEN isfinite(flow_iat_min) THEN flow_iat_min END) AS lo_flow_iat_min, max(CASE WHEN isfinite(fwd_iat_tot) THEN fwd_iat_tot END) AS hi_fwd_iat_tot, min(CASE WHEN isfinite(fwd_iat_tot) THEN fwd_iat_tot END) AS lo_fwd_iat_tot, max(CASE WHEN isfinite(fwd_iat_mean) THEN fwd_iat_mean END) AS hi_fwd_iat_mean, min(CASE WHEN isfinite(fwd_iat_mean) THEN fwd_iat_mean END) AS lo_fwd_iat_mean, max(CASE WHEN isfinite(fwd_iat_std) THEN fwd_iat_std END) AS hi_fwd_iat_std, min(CASE WHEN isfinite(fwd_iat_std) THEN fwd_iat_std END) AS lo_fwd_iat_std, max(CASE WHEN isfinite(fwd_iat_max) THEN fwd_iat_max END) AS hi_fwd_iat_max, min(CASE WHEN isfinite(fwd_iat_max) THEN fwd_iat_max END) AS lo_fwd_iat_max, max(CASE WHEN isfinite(fwd_iat_min) THEN fwd_iat_min END) AS hi_fwd_iat_min, min(CASE WHEN isfinite(fwd_iat_min) THEN fwd_iat_min END) AS lo_fwd_iat_min, max(CASE WHEN isfinite(bwd_iat_tot) THEN bwd_iat_tot END) AS hi_bwd_iat_tot, min(CASE WHEN isfinite(bwd_iat_tot) THEN bwd_iat_tot END) AS lo_bwd_iat_tot, max(CASE WHEN isfinite(bwd_iat_mean) THEN bwd_iat_mean END) AS hi_bwd_iat_mean, min(CASE WHEN isfinite(bwd_iat_mean) THEN bwd_iat_mean END) AS lo_bwd_iat_mean, max(CASE WHEN isfinite(bwd_iat_std) THEN bwd_iat_std END) AS hi_bwd_iat_std, min(CASE WHEN isfinite(bwd_iat_std) THEN bwd_iat_std END) AS lo_bwd_iat_std, max(CASE WHEN isfinite(bwd_iat_max) THEN bwd_iat_max END) AS hi_bwd_iat_max, min(CASE WHEN isfinite(bwd_iat_max) THEN bwd_iat_max END) AS lo_bwd_iat_max, max(CASE WHEN isfinite(bwd_iat_min) THEN bwd_iat_min END) AS hi_bwd_iat_min, min(CASE WHEN isfinite(bwd_iat_min) THEN bwd_iat_min END) AS lo_bwd_iat_min, max(CASE WHEN isfinite(fwd_pkts_s) THEN fwd_pkts_s END) AS hi_fwd_pkts_s, min(CASE WHEN isfinite(fwd_pkts_s) THEN fwd_pkts_s END) AS lo_fwd_pkts_s, max(CASE WHEN isfinite(bwd_pkts_s) THEN bwd_pkts_s END) AS hi_bwd_pkts_s, min(CASE WHEN isfinite(bwd_pkts_s) THEN bwd_pkts_s END) AS lo_bwd_pkts_s, max(CASE WHEN isfinite(pkt_len_min) THEN pkt_len_min END) AS hi_pkt_len_min, min(CASE WHEN isfinite(pkt_len_min) THEN pkt_len_min END) AS lo_pkt_len_min, max(CASE WHEN isfinite(pkt_len_max) THEN pkt_len_max END) AS hi_pkt_len_max, min(CASE WHEN isfinite(pkt_len_max) THEN pkt_len_max END) AS lo_pkt_len_max, max(CASE WHEN isfinite(pkt_len_mean) THEN pkt_len_mean END) AS hi_pkt_len_mean, min(CASE WHEN isfinite(pkt_len_mean) THEN pkt_len_mean END) AS lo_pkt_len_mean, max(CASE WHEN isfinite(pkt_len_std) THEN pkt_len_std END) AS hi_pkt_len_std, min(CASE WHEN isfinite(pkt_len_std) THEN pkt_len_std END) AS lo_pkt_len_std, max(CASE WHEN isfinite(pkt_len_var) THEN pkt_len_var END) AS hi_pkt_len_var, min(CASE WHEN isfinite(pkt_len_var) THEN pkt_len_var END) AS lo_pkt_len_var, max(CASE WHEN isfinite(down_up_ratio) THEN down_up_ratio END) AS hi_down_up_ratio, min(CASE WHEN isfinite(down_up_ratio) THEN down_up_ratio END) AS lo_down_up_ratio, max(CASE WHEN isfinite(pkt_size_avg) THEN pkt_size_avg END) AS hi_pkt_size_avg, min(CASE WHEN isfinite(pkt_size_avg) THEN pkt_size_avg END) AS lo_pkt_size_avg, max(CASE WHEN isfinite(fwd_seg_size_avg) THEN fwd_seg_size_avg END) AS hi_fwd_seg_size_avg, min(CASE WHEN isfinite(fwd_seg_size_avg) THEN fwd_seg_size_avg END) AS lo_fwd_seg_size_avg, max(CASE WHEN isfinite(bwd_seg_size_avg) THEN bwd_seg_size_avg END) AS hi_bwd_seg_size_avg, min(CASE WHEN isfinite(bwd_seg_size_avg) THEN bwd_seg_size_avg END) AS lo_bwd_seg_size_avg, max(CASE WHEN isfinite(fwd_byts_b_avg) THEN fwd_byts_b_avg END) AS hi_fwd_byts_b_avg, min(CASE WHEN isfinite(fwd_byts_b_avg) THEN fwd_byts_b_avg END) AS lo_fwd_byts_b_avg, max(CASE WHEN isfinite(fwd_pkts_b_avg) THEN fwd_pkts_b_avg END) AS hi_fwd_pkts_b_avg, min(CASE WHEN isfinite(fwd_pkts_b_avg) THEN fwd_pkts_b_avg END) AS lo_fwd_pkts_b_avg, max(CASE WHEN isfinite(fwd_blk_rate_avg) THEN fwd_blk_rate_avg END) AS hi_fwd_blk_rate_avg, min(CASE WHEN isfinite(fwd_blk_rate_avg) THEN fwd_blk_rate_avg END) AS lo_fwd_blk_rate_avg, max(CASE WHEN isfinite(bwd_byts_b_avg) THEN bwd_byts_b_avg END) AS hi_bwd_byts_b_avg, min(CASE WHEN isfinite(bwd_byts_b_avg) THEN bwd_byts_b_avg END) AS lo_bwd_byts_b_avg, max(CASE WHEN isfinite(bwd_pkts_b_avg) THEN bwd_pkts_b_avg END) AS hi_bwd_pkts_b_avg, min(CASE WHEN isfinite(bwd_pkts_b_avg) THEN bwd_pkts_b_avg END) AS lo_bwd_pkts_b_avg, max(CASE WHEN isfinite(bwd_blk_rate_avg) THEN bwd_blk_rate_avg END) AS hi_bwd_blk_rate_avg, min(CASE WHEN isfinite(bwd_blk_rate_avg) THEN bwd_blk_rate_avg END) AS lo_bwd_blk_rate_avg, max(CASE WHEN isfinite(active_mean) THEN active_mean END) AS hi_active_mean, min(CASE WHEN isfinite(active_mean) THEN active_mean END) AS lo_active_mean, max(CASE WHEN isfinite(active_std) THEN active_std END) AS hi_active_std, min(CASE WHEN isfinite(active_std) THEN active_std END) AS lo_active_std, max(CASE WHEN isfinite(active_max) THEN active_max END) AS hi_active_max, min(CASE WHEN isfinite(active_max) THEN active_max END) AS lo_active_max, max(CASE WHEN isfinite(active_min) THEN active_min END) AS hi_active_min, min(CASE WHEN isfinite(active_min) THEN active_min END) AS lo_active_min, max(CASE WHEN isfinite(idle_mean) THEN idle_mean END) AS hi_idle_mean, min(CASE WHEN isfinite(idle_mean) THEN idle_mean END) AS lo_idle_mean, max(CASE WHEN isfinite(idle_std) THEN idle_std END) AS hi_idle_std, min(CASE WHEN isfinite(idle_std) THEN idle_std END) AS lo_idle_std, max(CASE WHEN isfinite(idle_max) THEN idle_max END) AS hi_idle_max, min(CASE WHEN isfinite(idle_max) THEN idle_max END) AS lo_idle_max, max(CASE WHEN isfinite(idle_min) THEN idle_min END) AS hi_idle_min, min(CASE WHEN isfinite(idle_min) THEN idle_min END) AS lo_idle_min FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_id, f.src_ip, f.src_port, f.dst_ip, f.dst_port, f.protocol, f.timestamp, f.flow_duration, f.tot_fwd_pkts, f.tot_bwd_pkts, f.fwd_psh_flags, f.bwd_psh_flags, f.fwd_urg_flags, f.bwd_urg_flags, f.fwd_header_len, f.bwd_header_len, f.fin_flag_cnt, f.syn_flag_cnt, f.rst_flag_cnt, f.psh_flag_cnt, f.ack_flag_cnt, f.urg_flag_cnt, f.cwe_flag_count, f.ece_flag_cnt, f.subflow_fwd_pkts, f.subflow_fwd_byts, f.subflow_bwd_pkts, f.subflow_bwd_byts, f.init_fwd_win_byts, f.init_bwd_win_byts, f.fwd_act_data_pkts, f.fwd_seg_size_min, f.label, CASE WHEN isnan(f.totlen_fwd_pkts) THEN NULL WHEN f.totlen_fwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_fwd_pkts IS NOT NULL THEN s.hi_totlen_fwd_pkts WHEN f.totlen_fwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_fwd_pkts IS NOT NULL THEN s.lo_totlen_fwd_pkts ELSE f.totlen_fwd_pkts END AS totlen_fwd_pkts, CASE WHEN isnan(f.totlen_bwd_pkts) THEN NULL WHEN f.totlen_bwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_bwd_pkts IS NOT NULL THEN s.hi_totlen_bwd_pkts WHEN f.totlen_bwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_bwd_pkts IS NOT NULL THEN s.lo_totlen_bwd_pkts ELSE f.totlen_bwd_pkts END AS totlen_bwd_pkts, CASE WHEN isnan(f.fwd_pkt_len_max) THEN NULL WHEN f.fwd_pkt_len_max = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_max IS NOT NULL THEN s.hi_fwd_pkt_len_max WHEN f.fwd_pkt_len_max = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_max IS NOT NULL THEN s.lo_fwd_pkt_len_max ELSE f.fwd_pkt_len_max END AS fwd_pkt_len_max, CASE WHEN isnan(f.fwd_pkt_len_min) THEN NULL WHEN f.fwd_pkt_len_min = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_min IS NOT NULL THEN s.hi_fwd_pkt_len_min WHEN f.fwd_pkt_len_min = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_min IS NOT NULL THEN s.lo_fwd_pkt_len_min ELSE f.fwd_pkt_len_min END AS fwd_pkt_len_min, CASE WHEN isnan(f.fwd_pkt_len_mean) THEN NULL WHEN f.fwd_pkt_len_mean = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_mean IS NOT NULL THEN s.hi_fwd_pkt_len_mean WHEN f.fwd_pkt_len_mean = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_mean IS NOT NULL THEN s.lo_fwd_pkt_len_mean ELSE f.fwd_pkt_len_mean END AS fwd_pkt_len_mean, CASE WHEN isnan(f.fwd_pkt_len_std) THEN NULL WHEN f.fwd_pkt_len_std = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_std IS NOT NULL THEN s.hi_fwd_pkt_len_std WHEN f.fwd_pkt_len_std = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_std IS NOT NULL THEN s.lo_fwd_pkt_len_std ELSE f.fwd_pkt_len_std END AS fwd_pkt_len_std, CASE WHEN isnan(f.bwd_pkt_len_max) THEN NULL WHEN f.bwd_pkt_len_max = 'inf'::DOUBLE AND s.hi_bwd_pkt_len_max IS NOT NULL THEN s.hi_bwd_pkt_len_max WHEN f.bwd_pkt_len_max = '-inf'::DOUBLE AND s.lo_bwd_pkt_len_max IS NOT NULL THEN s.lo_bwd_pkt_len_max ELSE f.bwd_pkt_len_max END AS bwd_pkt_len_max, CASE WHEN isnan(f.bwd_pkt_len_min) THEN NULL WHEN f.bwd_pkt_len_min = 'inf'::DOUBLE AND s.hi_bwd_pkt_len_min IS NOT NULL THEN s.hi_bwd_pkt_len_min WHEN f.bwd_pkt_len_min = '-inf'::DOUBLE AND s.lo_bwd_pkt_len_min IS NOT NULL THEN s.lo_bwd_pkt_len_min ELSE f.bwd_pkt_len_min END AS bwd_pkt_len_min, CASE WHEN isnan(f.bwd_pkt_len_mean) THEN NULL WHEN f.bwd_pkt_len_mean = 'inf'::DOUBLE AND s.hi_bwd_pkt_len_mean IS NOT NULL THEN s.hi_bwd_pkt_len_mean WHEN f.bwd_pkt_len_mean = '-inf'::DOUBLE AND s.lo_bwd_pkt_len_mean IS NOT NULL THEN s.lo_bwd_pkt_len_mean ELSE f.bwd_pkt_len_mean END AS bwd_pkt_len_mean, CASE WHEN isnan(f.bwd_pkt_len_std) THEN NULL WHEN f.bwd_pkt_len_std = 'inf'::DOUBLE AND s.hi_bwd_pkt_len_std IS NOT NULL THEN s.hi_bwd_pkt_len_std WHEN f.bwd_pkt_len_std = '-inf'::DOUBLE AND s.lo_bwd_pkt_len_std IS NOT NULL THEN s.lo_bwd_pkt_len_std ELSE f.bwd_pkt_len_std END AS bwd_pkt_len_std, CASE WHEN isnan(f.flow_byts_s) THEN NULL WHEN f.flow_byts_s = 'inf'::DOUBLE AND s.hi_flow_byts_s IS NOT NULL THEN s.hi_flow_byts_s WHEN f.flow_byts_s = '-inf'::DOUBLE AND s.lo_flow_byts_s IS NOT NULL THEN s.lo_flow_byts_s ELSE f.flow_byts_s END AS flow_byts_s, CASE WHEN isnan(f.flow_pkts_s) THEN NULL WHEN f.flow_pkts_s = 'inf'::DOUBLE AND s.hi_flow_pkts_s IS NOT NULL THEN s.hi_flow_pkts_s WHEN f.flow_pkts_s = '-inf'::DOUBLE AND s.lo_flow_pkts_s IS NOT NULL THEN s.lo_flow_pkts_s ELSE f.flow_pkts_s END AS flow_pkts_s, CASE WHEN isnan(f.flow_iat_mean) THEN NULL WHEN f.flow_iat_mean = 'inf'::DOUBLE AND s.hi_flow_iat_mean IS NOT NULL THEN s.hi_flow_iat_mean WHEN f.flow_iat_mean = '-inf'::DOUBLE AND s.lo_flow_iat_mean IS NOT NULL THEN s.lo_flow_iat_mean ELSE f.flow_iat_mean END AS flow_iat_mean, CASE WHEN isnan(f.flow_iat_std) THEN NULL WHEN f.flow_iat_std = 'inf'::DOUBLE AND s.hi_flow_iat_std IS NOT NULL THEN s.hi_flow_iat_std WHEN f.flow_iat_std = '-inf'::DOUBLE AND s.lo_flow_iat_std IS NOT NULL THEN s.lo_flow_iat_std ELSE f.flow_iat_std END AS flow_iat_std, CASE WHEN isnan(f.flow_iat_max) THEN NULL WHEN f.flow_iat_max = 'inf'::DOUBLE AND s.hi_flow_iat_max IS NOT NULL THEN s.hi_flow_iat_max WHEN f.flow_iat_max = '-inf'::DOUBLE AND s.lo_flow_iat_max IS NOT NULL THEN s.lo_flow_iat_max ELSE f.flow_iat_max END AS flow_iat_max, CASE WHEN isnan(f.flow_iat_min) THEN NULL WHEN f.flow_iat_min = 'inf'::DOUBLE AND s.hi_flow_iat_min IS NOT NULL THEN s.hi_flow_iat_min WHEN f.flow_iat_min = '-inf'::DOUBLE AND s.lo_flow_iat_min IS NOT NULL THEN s.lo_flow_iat_min ELSE f.flow_iat_min END AS flow_iat_min, CASE WHEN isnan(f.fwd_iat_tot) THEN NULL WHEN f.fwd_iat_tot = 'inf'::DOUBLE AND s.hi_fwd_iat_tot IS NOT NULL THEN s.hi_fwd_iat_tot WHEN f.fwd_iat_tot = '-inf'::DOUBLE AND s.lo_fwd_iat_tot IS NOT NULL THEN s.lo_fwd_iat_tot ELSE f.fwd_iat_tot END AS fwd_iat_tot, CASE WHEN isnan(f.fwd_iat_mean) THEN NULL WHEN f.fwd_iat_mean = 'inf'::DOUBLE AND s.hi_fwd_iat_mean IS NOT NULL THEN s.hi_fwd_iat_mean WHEN f.fwd_iat_mean = '-inf'::DOUBLE AND s.lo_fwd_iat_mean IS NOT NULL THEN s.lo_fwd_iat_mean ELSE f.fwd_iat_mean END AS fwd_iat_mean, CASE WHEN isnan(f.fwd_iat_std) THEN NULL WHEN f.fwd_iat_std = 'inf'::DOUBLE AND s.hi_fwd_iat_std IS NOT NULL THEN s.hi_fwd_iat_std WHEN f.fwd_iat_std = '-inf'::DOUBLE AND s.lo_fwd_iat_std IS NOT NULL THEN s.lo_fwd_iat_std ELSE f.fwd_iat_std END AS fwd_iat_std, CASE WHEN isnan(f.fwd_iat_max) THEN NULL WHEN f.fwd_iat_max = 'inf'::DOUBLE AND s.hi_fwd_iat_max IS NOT NULL THEN s.hi_fwd_iat_max WHEN f.fwd_iat_max = '-inf'::DOUBLE AND s.lo_fwd_iat_max IS NOT NULL THEN s.lo_fwd_iat_max ELSE f.fwd_iat_max END AS fwd_iat_max, CASE WHEN isnan(f.fwd_iat_min) THEN NULL WHEN f.fwd_iat_min = 'inf'::DOUBLE AND s.hi_fwd_iat_min IS NOT NULL THEN s.hi_fwd_iat_min WHEN f.fwd_iat_min = '-inf'::DOUBLE AND s.lo_fwd_iat_min IS NOT NULL THEN s.lo_fwd_iat_min ELSE f.fwd_iat_min END AS fwd_iat_min, CASE WHEN isnan(f.bwd_iat_tot) THEN NULL WHEN f.bwd_iat_tot = 'inf'::DOUBLE AND s.hi_bwd_iat_tot IS NOT NULL THEN s.hi_bwd_iat_tot WHEN f.bwd_iat_tot = '-inf'::DOUBLE AND s.lo_bwd_iat_tot IS NOT NULL THEN s.lo_bwd_iat_tot ELSE f.bwd_iat_tot END AS bwd_iat_tot, CASE WHEN isnan(f.bwd_iat_mean) THEN NULL WHEN f.bwd_iat_mean = 'inf'::DOUBLE AND s.hi_bwd_iat_mean IS NOT NULL THEN s.hi_bwd_iat_mean WHEN f.bwd_iat_mean = '-inf'::DOUBLE AND s.lo_bwd_iat_mean IS NOT NULL THEN s.lo_bwd_iat_mean ELSE f.bwd_iat_mean END AS bwd_iat_mean, CASE WHEN isnan(f.bwd_iat_std) THEN NULL WHEN f.bwd_iat_std = 'inf'::DOUBLE AND s.hi_bwd_iat_std IS NOT NULL THEN s.hi_bwd_iat_std WHEN f.bwd_iat_std = '-inf'::DOUBLE AND s.lo_bwd_iat_std IS NOT NULL THEN s.lo_bwd_iat_std ELSE f.bwd_iat_std END AS bwd_iat_std, CASE WHEN isnan(f.bwd_iat_max) THEN NULL WHEN f.bwd_iat_max = 'inf'::DOUBLE AND s.hi_bwd_iat_max IS NOT NULL THEN s.hi_bwd_iat_max WHEN f.bwd_iat_max = '-inf'::DOUBLE AND s.lo_bwd_iat_max IS NOT NULL THEN s.lo_bwd_iat_max ELSE f.bwd_iat_max END AS bwd_iat_max, CASE WHEN isnan(f.bwd_iat_min) THEN NULL WHEN f.bwd_iat_min = 'inf'::DOUBLE AND s.hi_bwd_iat_min IS NOT NULL THEN s.hi_bwd_iat_min WHEN f.bwd_iat_min = '-inf'::DOUBLE AND s.lo_bwd_iat_min IS NOT NULL THEN s.lo_bwd_iat_min ELSE f.bwd_iat_min END AS bwd_iat_min, CASE WHEN isnan(f.fwd_pkts_s) THEN NULL WHEN f.fwd_pkts_s = 'inf'::DOUBLE AND s.hi_fwd_pkts_s IS NOT NULL THEN s.hi_fwd_pkts_s WHEN f.fwd_pkts_s = '-inf'::DOUBLE AND s.lo_fwd_pkts_s IS NOT NULL THEN s.lo_fwd_pkts_s ELSE f.fwd_pkts_s END AS fwd_pkts_s, CASE WHEN isnan(f.bwd_pkts_s) THEN NULL WHEN f.bwd_pkts_s = 'inf'::DOUBLE AND s.hi_bwd_pkts_s IS NOT NULL THEN s.hi_bwd_pkts_s WHEN f.bwd_pkts_s = '-inf'::DOUBLE AND s.lo_bwd_pkts_s IS NOT NULL THEN s.lo_bwd_pkts_s ELSE f.bwd_pkts_s END AS bwd_pkts_s, CASE WHEN isnan(f.pkt_len_min) THEN NULL WHEN f.pkt_len_min = 'inf'::DOUBLE AND s.hi_pkt_len_min IS NOT NULL THEN s.hi_pkt_len_min WHEN f.pkt_len_min = '-inf'::DOUBLE AND s.lo_pkt_len_min IS NOT NULL THEN s.lo_pkt_len_min ELSE f.pkt_len_min END AS pkt_len_min, CASE WHEN isnan(f.pkt_len_max) THEN NULL WHEN f.pkt_len_max = 'inf'::DOUBLE AND s.hi_pkt_len_max IS NOT NULL THEN s.hi_pkt_len_max WHEN f.pkt_len_max = '-inf'::DOUBLE AND s.lo_pkt_len_max IS NOT NULL THEN s.lo_pkt_len_max ELSE f.pkt_len_max END AS pkt_len_max, CASE WHEN isnan(f.pkt_len_mean) THEN NULL WHEN f.pkt_len_mean = 'inf'::DOUBLE AND s.hi_pkt_len_mean IS NOT NULL THEN s.hi_pkt_len_mean WHEN f.pkt_len_mean = '-inf'::DOUBLE AND s.lo_pkt_len_mean IS NOT NULL THEN s.lo_pkt_len_mean ELSE f.pkt_len_mean END AS pkt_len_mean, CASE WHEN isnan(f.pkt_len_std) THEN NULL WHEN f.pkt_len_std = 'inf'::DOUBLE AND s.hi_pkt_len_std IS NOT NULL THEN s.hi_pkt_len_std WHEN f.pkt_len_std = '-inf'::DOUBLE AND s.lo_pkt_len_std IS NOT NULL THEN s.lo_pkt_len_std ELSE f.pkt_len_std END AS pkt_len_std, CASE WHEN isnan(f.pkt_len_var) THEN NULL WHEN f.pkt_len_var = 'inf'::DOUBLE AND s.hi_pkt_len_var IS NOT NULL THEN s.hi_pkt_len_var WHEN f.pkt_len_var = '-inf'::DOUBLE AND s.lo_pkt_len_var IS NOT NULL THEN s.lo_pkt_len_var ELSE f.pkt_len_var END AS pkt_len_var, CASE WHEN isnan(f.down_up_ratio) THEN NULL WHEN f.down_up_ratio = 'inf'::DOUBLE AND s.hi_down_up_ratio IS NOT NULL THEN s.hi_down_up_ratio WHEN f.down_up_ratio = '-inf'::DOUBLE AND s.lo_down_up_ratio IS NOT NULL THEN s.lo_down_up_ratio ELSE f.down_up_ratio END AS down_up_ratio, CASE WHEN isnan(f.pkt_size_avg) THEN NULL WHEN f.pkt_size_avg = 'inf'::DOUBLE AND s.hi_pkt_size_avg IS NOT NULL THEN s.hi_pkt_size_avg WHEN f.pkt_size_avg = '-inf'::DOUBLE AND s.lo_pkt_size_avg IS NOT NULL THEN s.lo_pkt_size_avg ELSE f.pkt_size_avg END AS pkt_size_avg, CASE WHEN isnan(f.fwd_seg_size_avg) THEN NULL WHEN f.fwd_seg_size_avg = 'inf'::DOUBLE AND s.hi_fwd_seg_size_avg IS NOT NULL THEN s.hi_fwd_seg_size_avg WHEN f.fwd_seg_size_avg = '-inf'::DOUBLE AND s.lo_fwd_seg_size_avg IS NOT NULL THEN s.lo_fwd_seg_size_avg ELSE f.fwd_seg_size_avg END AS fwd_seg_size_avg, CASE WHEN isnan(f.bwd_seg_size_avg) THEN NULL WHEN f.bwd_seg_size_avg = 'inf'::DOUBLE AND s.hi_bwd_seg_size_avg IS NOT NULL THEN s.hi_bwd_seg_size_avg WHEN f.bwd_seg_size_avg = '-inf'::DOUBLE AND s.lo_bwd_seg_size_avg IS NOT NULL THEN s.lo_bwd_seg_size_avg ELSE f.bwd_seg_size_avg END AS bwd_seg_size_avg, CASE WHEN isnan(f.fwd_byts_b_avg) THEN NULL WHEN f.fwd_byts_b_avg = 'inf'::DOUBLE AND s.hi_fwd_byts_b_avg IS NOT NULL THEN s.hi_fwd_byts_b_avg WHEN f.fwd_byts_b_avg = '-inf'::DOUBLE AND s.lo_fwd_byts_b_avg IS NOT NULL THEN s.lo_fwd_byts_b_avg ELSE f.fwd_byts_b_avg END AS fwd_byts_b_avg, CASE WHEN isnan(f.fwd_pkts_b_avg) THEN NULL WHEN f.fwd_pkts_b_avg = 'inf'::DOUBLE AND s.hi_fwd_pkts_b_avg IS NOT NULL THEN s.hi_fwd_pkts_b_avg WHEN f.fwd_pkts_b_avg = '-inf'::DOUBLE AND s.lo_fwd_pkts_b_avg IS NOT NULL THEN s.lo_fwd_pkts_b_avg ELSE f.fwd_pkts_b_avg END AS fwd_pkts_b_avg, CASE WHEN isnan(f.fwd_blk_rate_avg) THEN NULL WHEN f.fwd_blk_rate_avg = 'inf'::DOUBLE AND s.hi_fwd_blk_rate_avg IS NOT NULL THEN s.hi_fwd_blk_rate_avg WHEN f.fwd_blk_rate_avg = '-inf'::DOUBLE AND s.lo_fwd_blk_rate_avg IS NOT NULL THEN s.lo_fwd_blk_rate_avg ELSE f.fwd_blk_rate_avg END AS fwd_blk_rate_avg, CASE WHEN isnan(f.bwd_byts_b_avg) THEN NULL WHEN f.bwd_byts_b_avg = 'inf'::DOUBLE AND s.hi_bwd_byts_b_avg IS NOT NULL THEN s.hi_bwd_byts_b_avg WHEN f.bwd_byts_b_avg = '-inf'::DOUBLE AND s.lo_bwd_byts_b_avg IS NOT NULL THEN s.lo_bwd_byts_b_avg ELSE f.bwd_byts_b_avg END AS bwd_byts_b_avg, CASE WHEN isnan(f.bwd_pkts_b_avg) THEN NULL WHEN f.bwd_pkts_b_avg = 'inf'::DOUBLE AND s.hi_bwd_pkts_b_avg IS NOT NULL THEN s.hi_bwd_pkts_b_avg WHEN f.bwd_pkts_b_avg = '-inf'::DOUBLE AND s.lo_bwd_pkts_b_avg IS NOT NULL THEN s.lo_bwd_pkts_b_avg ELSE f.bwd_pkts_b_avg END AS bwd_pkts_b_avg, CASE WHEN isnan(f.bwd_blk_rate_avg) THEN NULL WHEN f.bwd_blk_rate_avg = 'inf'::DOUBLE AND s.hi_bwd_blk_rate_avg IS NOT NULL THEN s.hi_bwd_blk_rate_avg WHEN f.bwd_blk_rate_avg = '-inf'::DOUBLE AND s.lo_bwd_blk_rate_avg IS NOT NULL THEN s.lo_bwd_blk_rate_avg ELSE f.bwd_blk_rate_avg END AS bwd_blk_rate_avg, CASE WHEN isnan(f.active_mean) THEN NULL WHEN f.active_mean = 'inf'::DOUBLE AND s.hi_active_mean IS NOT NULL THEN s.hi_active_mean WHEN f.active_mean = '-inf'::DOUBLE AND s.lo_active_mean IS NOT NULL THEN s.lo_active_mean ELSE f.active_mean END AS active_mean, CASE WHEN isnan(f.active_std) THEN NULL WHEN f.active_std = 'inf'::DOUBLE AND s.hi_active_std IS NOT NULL THEN s.hi_active_std WHEN f.active_std = '-inf'::DOUBLE AND s.lo_active_std IS NOT NULL THEN s.lo_active_std ELSE f.active_std END AS active_std, CASE WHEN isnan(f.active_max) THEN NULL WHEN f.active_max = 'inf'::DOUBLE AND s.hi_active_max IS NOT NULL THEN s.hi_active_max WHEN f.active_max = '-inf'::DOUBLE AND s.lo_active_max IS NOT NULL THEN s.lo_active_max ELSE f.active_max END AS active_max, CASE WHEN isnan(f.active_min) THEN NULL WHEN f.active_min = 'inf'::DOUBLE AND s.hi_active_min IS NOT NULL THEN s.hi_active_min WHEN f.active_min = '-inf'::DOUBLE AND s.lo_active_min IS NOT NULL THEN s.lo_active_min ELSE f.active_min END AS active_min, CASE WHEN isnan(f.idle_mean) THEN NULL WHEN f.idle_mean = 'inf'::DOUBLE AND s.hi_idle_mean IS NOT NULL THEN s.hi_idle_mean WHEN f.idle_mean = '-inf'::DOUBLE AND s.lo_idle_mean IS NOT NULL THEN s.lo_idle_mean ELSE f.idle_mean END AS idle_mean, CASE WHEN isnan(f.idle_std) THEN NULL WHEN f.idle_std = 'inf'::DOUBLE AND s.hi_idle_std IS NOT NULL THEN s.hi_idle_std WHEN f.idle_std = '-inf'::DOUBLE AND s.lo_idle_std IS NOT NULL THEN s.lo_idle_std ELSE f.idle_std END AS idle_std, CASE WHEN isnan(f.idle_max) THEN NULL WHEN f.idle_max = 'inf'::DOUBLE AND s.hi_idle_max IS NOT NULL THEN s.hi_idle_max WHEN f.idle_max = '-inf'::DOUBLE AND s.lo_idle_max IS NOT NULL THEN s.lo_idle_max ELSE f.idle_max END AS idle_max, CASE WHEN isnan(f.idle_min) THEN NULL WHEN f.idle_min = 'inf'::DOUBLE AND s.hi_idle_min IS NOT NULL THEN s.hi_idle_min WHEN f.idle_min = '-inf'::DOUBLE AND s.lo_idle_min IS NOT NULL THEN s.lo_idle_min ELSE f.idle_min END AS idle_min FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
d AS (SELECT capture_id, count(*) AS k FROM (SELECT DISTINCT * FROM clamped) GROUP BY capture_id),
r AS (SELECT capture_id, count(*) AS n FROM clamped GROUP BY capture_id)
SELECT r.capture_id, CAST(n AS BIGINT) AS rows, CAST(n - k AS BIGINT) AS duplicate_rows,
       round_even(CAST(CAST(n - k AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 AS duplicate_pct
FROM r JOIN d ON r.capture_id = d.capture_id
