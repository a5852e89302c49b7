-- Share of each capture's flows passing the flow rate consistency rule, after clamping.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS hi_totlen_fwd_pkts, min(CASE WHEN isfinite(totlen_fwd_pkts) THEN totlen_fwd_pkts END) AS lo_totlen_fwd_pkts, max(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS hi_totlen_bwd_pkts, min(CASE WHEN isfinite(totlen_bwd_pkts) THEN totlen_bwd_pkts END) AS lo_totlen_bwd_pkts, max(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS hi_flow_byts_s, min(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS lo_flow_byts_s FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_duration, CASE WHEN isnan(f.totlen_fwd_pkts) THEN NULL WHEN f.totlen_fwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_fwd_pkts IS NOT NULL THEN s.hi_totlen_fwd_pkts WHEN f.totlen_fwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_fwd_pkts IS NOT NULL THEN s.lo_totlen_fwd_pkts ELSE f.totlen_fwd_pkts END AS totlen_fwd_pkts, CASE WHEN isnan(f.totlen_bwd_pkts) THEN NULL WHEN f.totlen_bwd_pkts = 'inf'::DOUBLE AND s.hi_totlen_bwd_pkts IS NOT NULL THEN s.hi_totlen_bwd_pkts WHEN f.totlen_bwd_pkts = '-inf'::DOUBLE AND s.lo_totlen_bwd_pkts IS NOT NULL THEN s.lo_totlen_bwd_pkts ELSE f.totlen_bwd_pkts END AS totlen_bwd_pkts, CASE WHEN isnan(f.flow_byts_s) THEN NULL WHEN f.flow_byts_s = 'inf'::DOUBLE AND s.hi_flow_byts_s IS NOT NULL THEN s.hi_flow_byts_s WHEN f.flow_byts_s = '-inf'::DOUBLE AND s.lo_flow_byts_s IS NOT NULL THEN s.lo_flow_byts_s ELSE f.flow_byts_s END AS flow_byts_s FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
a AS (SELECT capture_id, count(*) AS n, count_if(coalesce(flow_duration > 0 AND abs((totlen_fwd_pkts + totlen_bwd_pkts) / CAST(flow_duration AS DOUBLE) - flow_byts_s) < 0.001e0, false)) AS p, count_if(coalesce(flow_duration > 0, false)) AS e FROM clamped GROUP BY capture_id)
SELECT capture_id, CAST(n AS BIGINT) AS rows, CAST(CASE WHEN e > 0 THEN p END AS BIGINT) AS passing,
       CASE WHEN e > 0 THEN CAST(p AS DOUBLE) / n END AS pass_rate,
       CASE WHEN e > 0 THEN round_even(CAST(CAST(p AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 END AS pass_pct
FROM a
