-- Share of each capture's flows passing the iat consistency rule, after clamping.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_iat_min) THEN flow_iat_min END) AS hi_flow_iat_min, min(CASE WHEN isfinite(flow_iat_min) THEN flow_iat_min END) AS lo_flow_iat_min, max(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS hi_flow_iat_mean, min(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS lo_flow_iat_mean, max(CASE WHEN isfinite(flow_iat_max) THEN flow_iat_max END) AS hi_flow_iat_max, min(CASE WHEN isfinite(flow_iat_max) THEN flow_iat_max END) AS lo_flow_iat_max FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, CASE WHEN isnan(f.flow_iat_min) THEN NULL WHEN f.flow_iat_min = 'inf'::DOUBLE AND s.hi_flow_iat_min IS NOT NULL THEN s.hi_flow_iat_min WHEN f.flow_iat_min = '-inf'::DOUBLE AND s.lo_flow_iat_min IS NOT NULL THEN s.lo_flow_iat_min ELSE f.flow_iat_min END AS flow_iat_min, CASE WHEN isnan(f.flow_iat_mean) THEN NULL WHEN f.flow_iat_mean = 'inf'::DOUBLE AND s.hi_flow_iat_mean IS NOT NULL THEN s.hi_flow_iat_mean WHEN f.flow_iat_mean = '-inf'::DOUBLE AND s.lo_flow_iat_mean IS NOT NULL THEN s.lo_flow_iat_mean ELSE f.flow_iat_mean END AS flow_iat_mean, CASE WHEN isnan(f.flow_iat_max) THEN NULL WHEN f.flow_iat_max = 'inf'::DOUBLE AND s.hi_flow_iat_max IS NOT NULL THEN s.hi_flow_iat_max WHEN f.flow_iat_max = '-inf'::DOUBLE AND s.lo_flow_iat_max IS NOT NULL THEN s.lo_flow_iat_max ELSE f.flow_iat_max END AS flow_iat_max FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
a AS (SELECT capture_id, count(*) AS n, count_if(coalesce(flow_iat_min <= flow_iat_mean AND flow_iat_mean <= flow_iat_max, false)) AS p, count(*) AS e FROM clamped GROUP BY capture_id)
SELECT capture_id, CAST(n AS BIGINT) AS rows, CAST(CASE WHEN e > 0 THEN p END AS BIGINT) AS passing,
       CASE WHEN e > 0 THEN CAST(p AS DOUBLE) / n END AS pass_rate,
       CASE WHEN e > 0 THEN round_even(CAST(CAST(p AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 END AS pass_pct
FROM a
