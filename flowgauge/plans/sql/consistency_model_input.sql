-- Six imputed features and the case-sensitive attack label per flow.
WITH b AS (SELECT capture_id, CAST(tot_fwd_pkts AS DOUBLE) AS tot_fwd_pkts, CAST(tot_bwd_pkts AS DOUBLE) AS tot_bwd_pkts, CAST(flow_duration AS DOUBLE) AS flow_duration, CAST(flow_byts_s AS DOUBLE) AS flow_byts_s, CAST(flow_pkts_s AS DOUBLE) AS flow_pkts_s, CAST(flow_iat_mean AS DOUBLE) AS flow_iat_mean, CAST(coalesce(contains(label, 'DDoS'), false) AS INTEGER) AS label_strict FROM flow_records),
s AS (SELECT capture_id, max(CASE WHEN isinf(tot_fwd_pkts) THEN 1 ELSE 0 END) AS inf_tot_fwd_pkts, max(CASE WHEN isfinite(tot_fwd_pkts) THEN tot_fwd_pkts END) AS hi_tot_fwd_pkts, max(CASE WHEN isinf(tot_bwd_pkts) THEN 1 ELSE 0 END) AS inf_tot_bwd_pkts, max(CASE WHEN isfinite(tot_bwd_pkts) THEN tot_bwd_pkts END) AS hi_tot_bwd_pkts, max(CASE WHEN isinf(flow_duration) THEN 1 ELSE 0 END) AS inf_flow_duration, max(CASE WHEN isfinite(flow_duration) THEN flow_duration END) AS hi_flow_duration, max(CASE WHEN isinf(flow_byts_s) THEN 1 ELSE 0 END) AS inf_flow_byts_s, max(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS hi_flow_byts_s, max(CASE WHEN isinf(flow_pkts_s) THEN 1 ELSE 0 END) AS inf_flow_pkts_s, max(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS hi_flow_pkts_s, max(CASE WHEN isinf(flow_iat_mean) THEN 1 ELSE 0 END) AS inf_flow_iat_mean, max(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS hi_flow_iat_mean FROM b GROUP BY capture_id),
f AS (SELECT b.capture_id, CASE WHEN s.inf_tot_fwd_pkts = 1 THEN (CASE WHEN isfinite(b.tot_fwd_pkts) THEN b.tot_fwd_pkts ELSE s.hi_tot_fwd_pkts END) WHEN NOT isnan(b.tot_fwd_pkts) THEN b.tot_fwd_pkts END AS tot_fwd_pkts, CASE WHEN s.inf_tot_bwd_pkts = 1 THEN (CASE WHEN isfinite(b.tot_bwd_pkts) THEN b.tot_bwd_pkts ELSE s.hi_tot_bwd_pkts END) WHEN NOT isnan(b.tot_bwd_pkts) THEN b.tot_bwd_pkts END AS tot_bwd_pkts, CASE WHEN s.inf_flow_duration = 1 THEN (CASE WHEN isfinite(b.flow_duration) THEN b.flow_duration ELSE s.hi_flow_duration END) WHEN NOT isnan(b.flow_duration) THEN b.flow_duration END AS flow_duration, CASE WHEN s.inf_flow_byts_s = 1 THEN (CASE WHEN isfinite(b.flow_byts_s) THEN b.flow_byts_s ELSE s.hi_flow_byts_s END) WHEN NOT isnan(b.flow_byts_s) THEN b.flow_byts_s END AS flow_byts_s, CASE WHEN s.inf_flow_pkts_s = 1 THEN (CASE WHEN isfinite(b.flow_pkts_s) THEN b.flow_pkts_s ELSE s.hi_flow_pkts_s END) WHEN NOT isnan(b.flow_pkts_s) THEN b.flow_pkts_s END AS flow_pkts_s, CASE WHEN s.inf_flow_iat_mean = 1 THEN (CASE WHEN isfinite(b.flow_iat_mean) THEN b.flow_iat_mean ELSE s.hi_flow_iat_mean END) WHEN NOT isnan(b.flow_iat_mean) THEN b.flow_iat_mean END AS flow_iat_mean, b.label_strict FROM b JOIN s ON b.capture_id = s.capture_id),
m AS (SELECT capture_id, avg(CASE WHEN isfinite(tot_fwd_pkts) THEN tot_fwd_pkts END) AS m_tot_fwd_pkts, avg(CASE WHEN isfinite(tot_bwd_pkts) THEN tot_bwd_pkts END) AS m_tot_bwd_pkts, avg(CASE WHEN isfinite(flow_duration) THEN flow_duration END) AS m_flow_duration, avg(CASE WHEN isfinite(flow_byts_s) THEN flow_byts_s END) AS m_flow_byts_s, avg(CASE WHEN isfinite(flow_pkts_s) THEN flow_pkts_s END) AS m_flow_pkts_s, avg(CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END) AS m_flow_iat_mean FROM f GROUP BY capture_id)
SELECT f.capture_id, CASE WHEN isfinite(f.tot_fwd_pkts) THEN f.tot_fwd_pkts ELSE m.m_tot_fwd_pkts END AS tot_fwd_pkts, CASE WHEN isfinite(f.tot_bwd_pkts) THEN f.tot_bwd_pkts ELSE m.m_tot_bwd_pkts END AS tot_bwd_pkts, CASE WHEN isfinite(f.flow_duration) THEN f.flow_duration ELSE m.m_flow_duration END AS flow_duration, CASE WHEN isfinite(f.flow_byts_s) THEN f.flow_byts_s ELSE m.m_flow_byts_s END AS flow_byts_s, CASE WHEN isfinite(f.flow_pkts_s) THEN f.flow_pkts_s ELSE m.m_flow_pkts_s END AS flow_pkts_s, CASE WHEN isfinite(f.flow_iat_mean) THEN f.flow_iat_mean ELSE m.m_flow_iat_mean END AS flow_iat_mean, f.label_strict FROM f JOIN m ON f.capture_id = m.capture_id
