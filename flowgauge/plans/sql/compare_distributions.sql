-- 50-bin histogram of flow duration per capture over its own range, with mean and deviation.
WITH vals AS (SELECT capture_id, CAST(flow_duration AS DOUBLE) AS v FROM flow_records WHERE isfinite(CAST(flow_duration AS DOUBLE))),
st AS (SELECT capture_id, min(v) AS mn, max(v) AS mx FROM vals GROUP BY capture_id),
s AS (SELECT capture_id, CASE WHEN mn = mx THEN mn - 0.5e0 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5e0 ELSE mx END AS hi,
             (CASE WHEN mn = mx THEN mx + 0.5e0 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5e0 ELSE mn END) / 50e0 AS w FROM st),
g0 AS (SELECT v.*, s.lo, s.w, CAST(least(greatest(floor((v.v - s.lo) / s.w), 0), 49) AS INTEGER) AS guess FROM vals v JOIN s ON v.capture_id = s.capture_id),
b AS (SELECT capture_id, CASE WHEN guess > 0 AND v < lo + guess * w THEN guess - 1
                      WHEN guess < 49 AND v >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END AS bin FROM g0),
c AS (SELECT capture_id, bin, count(*) AS n FROM b GROUP BY capture_id, bin),
g AS (SELECT s.*, CAST(i AS INTEGER) AS bin FROM s, range(50) t(i))
SELECT h.capture_id, h.bin, h.bin_lo, h.bin_hi, h.count, m.mean, m.std FROM (SELECT g.capture_id, g.bin, g.lo + g.bin * g.w AS bin_lo,
       CASE WHEN g.bin = 49 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.capture_id = c.capture_id AND g.bin = c.bin) h
JOIN (SELECT capture_id AS cid, avg(CAST(flow_duration AS DOUBLE)) AS mean, stddev_samp(CAST(flow_duration AS DOUBLE)) AS std
      FROM flow_records WHERE flow_duration IS NOT NULL GROUP BY capture_id) m ON h.capture_id = m.cid
