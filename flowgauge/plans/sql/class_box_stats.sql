-- Box-plot figures of flow packet rate per class and capture.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS hi_flow_pkts_s, min(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS lo_flow_pkts_s FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.label, CASE WHEN isnan(f.flow_pkts_s) THEN NULL WHEN f.flow_pkts_s = 'inf'::DOUBLE AND s.hi_flow_pkts_s IS NOT NULL THEN s.hi_flow_pkts_s WHEN f.flow_pkts_s = '-inf'::DOUBLE AND s.lo_flow_pkts_s IS NOT NULL THEN s.lo_flow_pkts_s ELSE f.flow_pkts_s END AS flow_pkts_s FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
v AS (SELECT capture_id, 'attack' AS class, flow_pkts_s AS v FROM clamped WHERE isfinite(flow_pkts_s) AND coalesce(contains(lower(label), 'ddos'), false)
      UNION ALL SELECT capture_id, 'benign' AS class, flow_pkts_s AS v FROM clamped WHERE isfinite(flow_pkts_s) AND coalesce(contains(lower(label), 'benign'), false)),
q AS (SELECT capture_id, class, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY capture_id, class),
both_ AS (SELECT capture_id FROM q GROUP BY capture_id HAVING count(*) = 2)
SELECT q.capture_id, q.class, q.n, q.q1, q.median, q.q3,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5e0 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5e0 * (q.q3 - q.q1)) AS whisker_hi,
  CAST(count_if(v.v < q.q1 - 1.5e0 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5e0 * (q.q3 - q.q1)) AS BIGINT) AS beyond
FROM q JOIN both_ ON q.capture_id = both_.capture_id JOIN v ON v.capture_id = q.capture_id AND v.class = q.class
GROUP BY q.capture_id, q.class, q.n, q.q1, q.median, q.q3
