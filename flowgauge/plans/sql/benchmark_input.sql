-- The detection benchmark's rows.
SELECT capture_id, flow_id, CAST(flow_duration AS DOUBLE) AS flow_duration, CAST(flow_iat_mean AS DOUBLE) AS flow_iat_mean,
       CAST(tot_fwd_pkts AS DOUBLE) AS tot_fwd_pkts, CAST(coalesce(contains(lower(label), 'ddos'), false) AS INTEGER) AS label_class
FROM flow_records
WHERE label IS NOT NULL AND flow_duration IS NOT NULL AND flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean) AND tot_fwd_pkts IS NOT NULL
