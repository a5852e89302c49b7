-- Benchmark features clipped to the 2nd and 98th percentiles per capture (profile heavy).
WITH b AS (SELECT capture_id, flow_id, CAST(flow_duration AS DOUBLE) AS flow_duration, CAST(flow_iat_mean AS DOUBLE) AS flow_iat_mean,
       CAST(tot_fwd_pkts AS DOUBLE) AS tot_fwd_pkts, CAST(coalesce(contains(lower(label), 'ddos'), false) AS INTEGER) AS label_class
FROM flow_records
WHERE label IS NOT NULL AND flow_duration IS NOT NULL AND flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND tot_fwd_pkts IS NOT NULL),
p AS (SELECT capture_id, quantile_cont(flow_duration, 0.02) AS lo_flow_duration, quantile_cont(flow_duration, 0.98) AS hi_flow_duration, quantile_cont(flow_iat_mean, 0.02) AS lo_flow_iat_mean, quantile_cont(flow_iat_mean, 0.98) AS hi_flow_iat_mean, quantile_cont(tot_fwd_pkts, 0.02) AS lo_tot_fwd_pkts, quantile_cont(tot_fwd_pkts, 0.98) AS hi_tot_fwd_pkts FROM b GROUP BY capture_id)
SELECT b.capture_id, b.flow_id, b.flow_duration, b.flow_iat_mean, b.tot_fwd_pkts, b.label_class, 'heavy' AS profile_name, least(greatest(b.flow_duration, p.lo_flow_duration), p.hi_flow_duration) AS new_flow_duration, least(greatest(b.flow_iat_mean, p.lo_flow_iat_mean), p.hi_flow_iat_mean) AS new_flow_iat_mean, least(greatest(b.tot_fwd_pkts, p.lo_tot_fwd_pkts), p.hi_tot_fwd_pkts) AS new_tot_fwd_pkts
FROM b JOIN p ON b.capture_id = p.capture_id
