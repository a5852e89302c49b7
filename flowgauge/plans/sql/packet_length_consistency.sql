-- Share of each capture's flows passing the packet length consistency rule, after clamping.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(pkt_len_min) THEN pkt_len_min END) AS hi_pkt_len_min, min(CASE WHEN isfinite(pkt_len_min) THEN pkt_len_min END) AS lo_pkt_len_min, max(CASE WHEN isfinite(pkt_len_mean) THEN pkt_len_mean END) AS hi_pkt_len_mean, min(CASE WHEN isfinite(pkt_len_mean) THEN pkt_len_mean END) AS lo_pkt_len_mean, max(CASE WHEN isfinite(pkt_len_max) THEN pkt_len_max END) AS hi_pkt_len_max, min(CASE WHEN isfinite(pkt_len_max) THEN pkt_len_max END) AS lo_pkt_len_max FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, CASE WHEN isnan(f.pkt_len_min) THEN NULL WHEN f.pkt_len_min = 'inf'::DOUBLE AND s.hi_pkt_len_min IS NOT NULL THEN s.hi_pkt_len_min WHEN f.pkt_len_min = '-inf'::DOUBLE AND s.lo_pkt_len_min IS NOT NULL THEN s.lo_pkt_len_min ELSE f.pkt_len_min END AS pkt_len_min, CASE WHEN isnan(f.pkt_len_mean) THEN NULL WHEN f.pkt_len_mean = 'inf'::DOUBLE AND s.hi_pkt_len_mean IS NOT NULL THEN s.hi_pkt_len_mean WHEN f.pkt_len_mean = '-inf'::DOUBLE AND s.lo_pkt_len_mean IS NOT NULL THEN s.lo_pkt_len_mean ELSE f.pkt_len_mean END AS pkt_len_mean, CASE WHEN isnan(f.pkt_len_max) THEN NULL WHEN f.pkt_len_max = 'inf'::DOUBLE AND s.hi_pkt_len_max IS NOT NULL THEN s.hi_pkt_len_max WHEN f.pkt_len_max = '-inf'::DOUBLE AND s.lo_pkt_len_max IS NOT NULL THEN s.lo_pkt_len_max ELSE f.pkt_len_max END AS pkt_len_max FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
a AS (SELECT capture_id, count(*) AS n, count_if(coalesce(pkt_len_min <= pkt_len_mean AND pkt_len_mean <= pkt_len_max, false)) AS p, count(*) AS e FROM clamped GROUP BY capture_id)
SELECT capture_id, CAST(n AS BIGINT) AS rows, CAST(CASE WHEN e > 0 THEN p END AS BIGINT) AS passing,
       CASE WHEN e > 0 THEN CAST(p AS DOUBLE) / n END AS pass_rate,
       CASE WHEN e > 0 THEN round_even(CAST(CAST(p AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 END AS pass_pct
FROM a
