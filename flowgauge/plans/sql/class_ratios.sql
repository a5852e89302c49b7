-- Uncapped attack/benign ratios of class means, 2 decimals.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS hi_flow_pkts_s, min(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS lo_flow_pkts_s FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_duration, f.syn_flag_cnt, f.label, CASE WHEN isnan(f.flow_pkts_s) THEN NULL WHEN f.flow_pkts_s = 'inf'::DOUBLE AND s.hi_flow_pkts_s IS NOT NULL THEN s.hi_flow_pkts_s WHEN f.flow_pkts_s = '-inf'::DOUBLE AND s.lo_flow_pkts_s IS NOT NULL THEN s.lo_flow_pkts_s ELSE f.flow_pkts_s END AS flow_pkts_s FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
m AS (SELECT capture_id, count_if(coalesce(contains(lower(label), 'ddos'), false)) AS na, count_if(coalesce(contains(lower(label), 'benign'), false)) AS nb,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN flow_pkts_s END) AS a1, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN flow_pkts_s END) AS b1,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN CAST(flow_duration AS DOUBLE) END) AS a2, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN CAST(flow_duration AS DOUBLE) END) AS b2,
  avg(CASE WHEN coalesce(contains(lower(label), 'ddos'), false) THEN CAST(syn_flag_cnt AS DOUBLE) END) AS a3, avg(CASE WHEN coalesce(contains(lower(label), 'benign'), false) THEN CAST(syn_flag_cnt AS DOUBLE) END) AS b3
  FROM clamped GROUP BY capture_id)
SELECT capture_id, CASE WHEN na > 0 AND nb > 0 AND b1 > 0 AND a1 IS NOT NULL THEN round_even(CAST(a1 / b1 AS DOUBLE) * 100e0, 0) / 100e0 END AS pkt_rate_ratio, CASE WHEN na > 0 AND nb > 0 AND b2 > 0 AND a2 IS NOT NULL THEN round_even(CAST(a2 / b2 AS DOUBLE) * 100e0, 0) / 100e0 END AS duration_ratio, CASE WHEN na > 0 AND nb > 0 AND b3 > 0 AND a3 IS NOT NULL THEN round_even(CAST(a3 / b3 AS DOUBLE) * 100e0, 0) / 100e0 END AS syn_ratio FROM m
