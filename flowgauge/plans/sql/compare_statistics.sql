-- Summary statistics of ten shared numeric columns per capture.
WITH filled_stats AS (SELECT capture_id, max(CASE WHEN isinf(totlen_fwd_pkts) THEN 1 ELSE 0 END) AS inf_totlen_fwd_pkts, max(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS hi_totlen_fwd_pkts, max(CASE WHEN isinf(totlen_bwd_pkts) THEN 1 ELSE 0 END) AS inf_totlen_bwd_pkts, max(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS hi_totlen_bwd_pkts, max(CASE WHEN isinf(fwd_pkt_len_max) THEN 1 ELSE 0 END) AS inf_fwd_pkt_len_max, max(CASE WHEN isfinite(fwd_pkt_len_max) THEN fwd_pkt_len_max END) AS hi_fwd_pkt_len_max, max(CASE WHEN isinf(fwd_pkt_len_min) THEN 1 ELSE 0 END) AS inf_fwd_pkt_len_min, max(CASE WHEN isfinite(fwd_pkt_len_min) THEN fwd_pkt_len_min END) AS hi_fwd_pkt_len_min FROM flow_records GROUP BY capture_id),
filled AS (SELECT f.capture_id, f.src_port, f.dst_port, f.protocol, f.flow_duration, f.tot_fwd_pkts, f.tot_bwd_pkts, CASE WHEN s.inf_totlen_fwd_pkts = 1 THEN (CASE WHEN isfinite(f.totlen_fwd_pkts) THEN f.totlen_fwd_pkts ELSE s.hi_totlen_fwd_pkts END) WHEN NOT isnan(f.totlen_fwd_pkts) THEN f.totlen_fwd_pkts END AS totlen_fwd_pkts, CASE WHEN s.inf_totlen_bwd_pkts = 1 THEN (CASE WHEN isfinite(f.totlen_bwd_pkts) THEN f.totlen_bwd_pkts ELSE s.hi_totlen_bwd_pkts END) WHEN NOT isnan(f.totlen_bwd_pkts) THEN f.totlen_bwd_pkts END AS totlen_bwd_pkts, CASE WHEN s.inf_fwd_pkt_len_max = 1 THEN (CASE WHEN isfinite(f.fwd_pkt_len_max) THEN f.fwd_pkt_len_max ELSE s.hi_fwd_pkt_len_max END) WHEN NOT isnan(f.fwd_pkt_len_max) THEN f.fwd_pkt_len_max END AS fwd_pkt_len_max, CASE WHEN s.inf_fwd_pkt_len_min = 1 THEN (CASE WHEN isfinite(f.fwd_pkt_len_min) THEN f.fwd_pkt_len_min ELSE s.hi_fwd_pkt_len_min END) WHEN NOT isnan(f.fwd_pkt_len_min) THEN f.fwd_pkt_len_min END AS fwd_pkt_len_min FROM flow_records f JOIN filled_stats s ON f.capture_id = s.capture_id),
l AS (SELECT capture_id, 'src_port' AS column_name, CAST(src_port AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'dst_port' AS column_name, CAST(dst_port AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'protocol' AS column_name, CAST(protocol AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'flow_duration' AS column_name, CAST(flow_duration AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'tot_fwd_pkts' AS column_name, CAST(tot_fwd_pkts AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'tot_bwd_pkts' AS column_name, CAST(tot_bwd_pkts AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'totlen_fwd_pkts' AS column_name, CAST(totlen_fwd_pkts AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'totlen_bwd_pkts' AS column_name, CAST(totlen_bwd_pkts AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'fwd_pkt_len_max' AS column_name, CAST(fwd_pkt_len_max AS DOUBLE) AS v FROM filled UNION ALL SELECT capture_id, 'fwd_pkt_len_min' AS column_name, CAST(fwd_pkt_len_min AS DOUBLE) AS v FROM filled)
SELECT capture_id, column_name, avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_samp(v) FILTER (WHERE isfinite(v)) AS std,
       quantile_cont(v, 0.5) FILTER (WHERE isfinite(v)) AS median, min(v) FILTER (WHERE isfinite(v)) AS min,
       max(v) FILTER (WHERE isfinite(v)) AS max, CAST(count_if(isinf(v)) AS BIGINT) AS infinite_count
FROM l GROUP BY capture_id, column_name HAVING count_if(isfinite(v)) > 0
