-- Pooled 40-bin histograms of three features.
WITH vals AS (SELECT 'flow_duration' AS feature, CAST(flow_duration AS DOUBLE) AS v FROM flow_records WHERE isfinite(CAST(flow_duration AS DOUBLE)) UNION ALL SELECT 'flow_iat_mean' AS feature, CAST(flow_iat_mean AS DOUBLE) AS v FROM flow_records WHERE isfinite(CAST(flow_iat_mean AS DOUBLE)) UNION ALL SELECT 'tot_fwd_pkts' AS feature, CAST(tot_fwd_pkts AS DOUBLE) AS v FROM flow_records WHERE isfinite(CAST(tot_fwd_pkts AS DOUBLE))),
st AS (SELECT feature, min(v) AS mn, max(v) AS mx FROM vals GROUP BY feature),
s AS (SELECT feature, CASE WHEN mn = mx THEN mn - 0.5e0 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5e0 ELSE mx END AS hi,
             (CASE WHEN mn = mx THEN mx + 0.5e0 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5e0 ELSE mn END) / 40e0 AS w FROM st),
g0 AS (SELECT v.*, s.lo, s.w, CAST(least(greatest(floor((v.v - s.lo) / s.w), 0), 39) AS INTEGER) AS guess FROM vals v JOIN s ON v.feature = s.feature),
b AS (SELECT feature, CASE WHEN guess > 0 AND v < lo + guess * w THEN guess - 1
                      WHEN guess < 39 AND v >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END AS bin FROM g0),
c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY feature, bin),
g AS (SELECT s.*, CAST(i AS INTEGER) AS bin FROM s, range(40) t(i))
SELECT g.feature, g.bin, g.lo + g.bin * g.w AS bin_lo,
       CASE WHEN g.bin = 39 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
