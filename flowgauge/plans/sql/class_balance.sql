-- Attack and benign flow counts per capture and the attack share.
SELECT capture_id, CAST(count_if(coalesce(contains(lower(label), 'ddos'), false)) AS BIGINT) AS ddos_count, CAST(count_if(coalesce(contains(lower(label), 'benign'), false)) AS BIGINT) AS benign_count,
       CAST(count_if(coalesce(contains(lower(label), 'ddos'), false)) AS DOUBLE) / count(*) AS ddos_ratio, round_even(CAST(CAST(count_if(coalesce(contains(lower(label), 'ddos'), false)) AS DOUBLE) / count(*) AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 AS ddos_ratio_pct
FROM flow_records GROUP BY capture_id
