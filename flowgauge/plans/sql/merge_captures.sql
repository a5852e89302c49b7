-- Each distinct flow of the land and of the underwater captures, with common time, rates and class.
WITH n AS (SELECT capture_id, flow_id, src_ip, dst_ip, timestamp, label,
                  nullif(CAST(COLUMNS(* EXCLUDE (capture_id, flow_id, src_ip, dst_ip, timestamp, label)) AS DOUBLE), 'nan'::DOUBLE) FROM flow_records),
d AS (SELECT CASE WHEN contains(dataset_type, 'IoUT') OR contains(dataset_type, 'Underwater') THEN 'underwater' ELSE 'land' END AS dataset,
             min(n.capture_id) AS capture_id, n.* EXCLUDE (capture_id) FROM n JOIN captures c ON n.capture_id = c.capture_id GROUP BY ALL)
SELECT dataset, capture_id, flow_id,
       coalesce(try_strptime(trim(timestamp, E' \t\r\n'), '%d/%m/%Y %I:%M:%S %p'), try_strptime(trim(timestamp, E' \t\r\n'), '%Y-%m-%d %H:%M:%S.%f'),
                try_strptime(trim(timestamp, E' \t\r\n'), '%d/%m/%Y %H:%M')) AS started_at,
       CASE WHEN flow_duration > 0 AND least(totlen_fwd_pkts, totlen_bwd_pkts) >= 0 AND isfinite(totlen_fwd_pkts) AND isfinite(totlen_bwd_pkts)
                 AND totlen_fwd_pkts IS NOT NULL AND totlen_bwd_pkts IS NOT NULL THEN (totlen_fwd_pkts + totlen_bwd_pkts) / (flow_duration / 1e6) END AS bytes_per_s,
       CASE WHEN flow_duration > 0 AND least(tot_fwd_pkts, tot_bwd_pkts) >= 0 THEN (tot_fwd_pkts + tot_bwd_pkts) / (flow_duration / 1e6) END AS packets_per_s,
       CAST(contains(lower(label), 'ddos') AS INTEGER) AS label_class
FROM d
