-- Underwater mean byte rate over 20% below its land baseline.
WITH clamped_stats AS (SELECT capture_id, max(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS hi_flow_iat_mean, min(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS lo_flow_iat_mean, max(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS hi_flow_byts_s, min(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS lo_flow_byts_s FROM flow_records GROUP BY capture_id),
clamped AS (SELECT f.capture_id, f.flow_duration, CASE WHEN isnan(f.flow_iat_mean) THEN NULL WHEN f.flow_iat_mean = 'inf'::DOUBLE AND s.hi_flow_iat_mean IS NOT NULL THEN s.hi_flow_iat_mean WHEN f.flow_iat_mean = '-inf'::DOUBLE AND s.lo_flow_iat_mean IS NOT NULL THEN s.lo_flow_iat_mean ELSE f.flow_iat_mean END AS flow_iat_mean, CASE WHEN isnan(f.flow_byts_s) THEN NULL WHEN f.flow_byts_s = 'inf'::DOUBLE AND s.hi_flow_byts_s IS NOT NULL THEN s.hi_flow_byts_s WHEN f.flow_byts_s = '-inf'::DOUBLE AND s.lo_flow_byts_s IS NOT NULL THEN s.lo_flow_byts_s ELSE f.flow_byts_s END AS flow_byts_s FROM flow_records f JOIN clamped_stats s ON f.capture_id = s.capture_id),
v AS (SELECT capture_id, avg(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS value FROM clamped GROUP BY capture_id)
SELECT c.capture_id, c.baseline_capture_id, v.value, b.value AS baseline_value, (1e0 - 0.2e0) * b.value AS threshold,
       coalesce(v.value < (1e0 - 0.2e0) * b.value, false) AS passed
FROM captures c JOIN v ON v.capture_id = c.capture_id JOIN v b ON b.capture_id = c.baseline_capture_id
WHERE coalesce((contains(c.dataset_type, 'IoUT') OR contains(c.dataset_type, 'Underwater')), false)
