-- Columns with many outliers or strong skew per capture.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS hi_totlen_fwd_pkts, min(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS lo_totlen_fwd_pkts, max(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS hi_totlen_bwd_pkts, min(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS lo_totlen_bwd_pkts, max(CASE WHEN isfinite(fwd_pkt_len_max) THEN fwd_pkt_len_max END) AS hi_fwd_pkt_len_max, min(CASE WHEN isfinite(fwd_pkt_len_max) THEN fwd_pkt_len_max END) AS lo_fwd_pkt_len_max, max(CASE WHEN isfinite(fwd_pkt_len_min) THEN fwd_pkt_len_min END) AS hi_fwd_pkt_len_min, min(CASE WHEN isfinite(fwd_pkt_len_min) THEN fwd_pkt_len_min END) AS lo_fwd_pkt_len_min FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.src_port, f.dst_port, f.protocol, f.flow_duration, f.tot_fwd_pkts, f.tot_bwd_pkts, CASE WHEN isnan(f.totlen_fwd_pkts) THEN NULL WHEN f.totlen_fwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_fwd_pkts IS NOT NULL THEN s.hi_totlen_fwd_pkts WHEN f.totlen_fwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_fwd_pkts IS NOT NULL THEN s.lo_totlen_fwd_pkts ELSE f.totlen_fwd_pkts END AS totlen_fwd_pkts, CASE WHEN isnan(f.totlen_bwd_pkts) THEN NULL WHEN f.totlen_bwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_bwd_pkts IS NOT NULL THEN s.hi_totlen_bwd_pkts WHEN f.totlen_bwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_bwd_pkts IS NOT NULL THEN s.lo_totlen_bwd_pkts ELSE f.totlen_bwd_pkts END AS totlen_bwd_pkts, CASE WHEN isnan(f.fwd_pkt_len_max) THEN NULL WHEN f.fwd_pkt_len_max = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_max IS NOT NULL THEN s.hi_fwd_pkt_len_max WHEN f.fwd_pkt_len_max = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_max IS NOT NULL THEN s.lo_fwd_pkt_len_max ELSE f.fwd_pkt_len_max END AS fwd_pkt_len_max, CASE WHEN isnan(f.fwd_pkt_len_min) THEN NULL WHEN f.fwd_pkt_len_min = 'inf'::DOUBLE AND s.hi_fwd_pkt_len_min IS NOT NULL THEN s.hi_fwd_pkt_len_min WHEN f.fwd_pkt_len_min = '-inf'::DOUBLE AND s.lo_fwd_pkt_len_min IS NOT NULL THEN s.lo_fwd_pkt_len_min ELSE f.fwd_pkt_len_min END AS fwd_pkt_len_min FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
l AS (SELECT capture_id, 'src_port' AS column_name, 1 AS position, CAST(src_port AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'dst_port' AS column_name, 2 AS position, CAST(dst_port AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'protocol' AS column_name, 3 AS position, CAST(protocol AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'flow_duration' AS column_name, 4 AS position, CAST(flow_duration AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'tot_fwd_pkts' AS column_name, 5 AS position, CAST(tot_fwd_pkts AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'tot_bwd_pkts' AS column_name, 6 AS position, CAST(tot_bwd_pkts AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'totlen_fwd_pkts' AS column_name, 7 AS position, CAST(totlen_fwd_pkts AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'totlen_bwd_pkts' AS column_name, 8 AS position, CAST(totlen_bwd_pkts AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'fwd_pkt_len_max' AS column_name, 9 AS position, CAST(fwd_pkt_len_max AS DOUBLE) AS v FROM clamped UNION ALL SELECT capture_id, 'fwd_pkt_len_min' AS column_name, 10 AS position, CAST(fwd_pkt_len_min AS DOUBLE) AS v FROM clamped),
f AS (SELECT * FROM l WHERE isfinite(v)),
q AS (SELECT capture_id, column_name, position, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM f GROUP BY capture_id, column_name, position),
r AS (SELECT capture_id, count(*) AS n FROM clamped GROUP BY capture_id),
o AS (SELECT q.capture_id, q.column_name, q.position, q.q1, q.q3,
        CAST(count_if(f.v < q.q1 - 1.5e0 * (q.q3 - q.q1) OR f.v > q.q3 + 1.5e0 * (q.q3 - q.q1)) AS BIGINT) AS outlier_count
      FROM q JOIN f ON q.capture_id = f.capture_id AND q.column_name = f.column_name GROUP BY q.capture_id, q.column_name, q.position, q.q1, q.q3),
io AS (SELECT o.*, 100e0 * o.outlier_count / r.n AS outlier_pct FROM o JOIN r ON o.capture_id = r.capture_id),
sk AS (SELECT capture_id, column_name, position, CAST(count(*) AS BIGINT) AS n,
         CASE WHEN count(*) < 3 THEN NULL WHEN min(v) = max(v) THEN 0e0 ELSE skewness(v) END AS skewness FROM f GROUP BY capture_id, column_name, position),
a AS (SELECT capture_id, CAST(count_if(outlier_pct > 10e0) AS INTEGER) AS outlier_features,
        coalesce(list(column_name ORDER BY position) FILTER (WHERE outlier_pct > 5e0), []) AS outlier_columns FROM io GROUP BY capture_id),
b AS (SELECT capture_id, CAST(count_if(abs(skewness) > 1e0) AS INTEGER) AS skewed_features,
        coalesce(list(column_name ORDER BY position) FILTER (WHERE abs(skewness) > 1e0), []) AS skewed_columns FROM sk GROUP BY capture_id)
SELECT r.capture_id, coalesce(a.outlier_features, 0) AS outlier_features, coalesce(a.outlier_columns, []) AS outlier_columns,
       coalesce(b.skewed_features, 0) AS skewed_features, coalesce(b.skewed_columns, []) AS skewed_columns
FROM r LEFT JOIN a ON r.capture_id = a.capture_id LEFT JOIN b ON r.capture_id = b.capture_id
