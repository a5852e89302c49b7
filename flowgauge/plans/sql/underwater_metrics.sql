-- Flow-duration variation and mean inter-arrival time of underwater captures.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS hi_flow_iat_mean, min(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS lo_flow_iat_mean FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_duration, CASE WHEN isnan(f.flow_iat_mean) THEN NULL WHEN f.flow_iat_mean = 'inf'::DOUBLE AND s.hi_flow_iat_mean IS NOT NULL THEN s.hi_flow_iat_mean WHEN f.flow_iat_mean = '-inf'::DOUBLE AND s.lo_flow_iat_mean IS NOT NULL THEN s.lo_flow_iat_mean ELSE f.flow_iat_mean END AS flow_iat_mean FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id)
SELECT f.capture_id,
  round_even(CAST(CASE WHEN avg(CAST(flow_duration AS DOUBLE)) > 0 THEN stddev_samp(CAST(flow_duration AS DOUBLE)) / avg(CAST(flow_duration AS DOUBLE)) END AS DOUBLE) * 10000e0, 0) / 10000e0 AS flow_duration_cv,
  round_even(CAST(avg(flow_iat_mean) AS DOUBLE) * 10000e0, 0) / 10000e0 AS mean_iat
FROM clamped f JOIN captures c ON f.capture_id = c.capture_id
WHERE coalesce((contains(c.dataset_type, 'IoUT') OR contains(c.dataset_type, 'Underwater')), false) GROUP BY f.capture_id
