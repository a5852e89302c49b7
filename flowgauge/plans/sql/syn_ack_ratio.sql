-- Share of TCP flows with both SYN and ACK set.
SELECT capture_id, CAST(count_if(coalesce(protocol = 6, false)) AS BIGINT) AS tcp_rows, CAST(count_if(coalesce(protocol = 6, false) AND coalesce(syn_flag_cnt > 0 AND ack_flag_cnt > 0, false)) AS BIGINT) AS syn_ack_rows,
  CASE WHEN count_if(coalesce(protocol = 6, false)) > 0 THEN CAST(count_if(coalesce(protocol = 6, false) AND coalesce(syn_flag_cnt > 0 AND ack_flag_cnt > 0, false)) AS DOUBLE) / count_if(coalesce(protocol = 6, false)) END AS syn_ack_share,
  CASE WHEN count_if(coalesce(protocol = 6, false)) > 0 THEN round_even(CAST(CAST(count_if(coalesce(protocol = 6, false) AND coalesce(syn_flag_cnt > 0 AND ack_flag_cnt > 0, false)) AS DOUBLE) / count_if(coalesce(protocol = 6, false)) AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 END AS syn_ack_pct
FROM flow_records GROUP BY capture_id
