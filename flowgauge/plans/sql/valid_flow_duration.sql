-- Share of each capture's flows passing the valid flow duration rule, after clamping.
WITH clamped AS (SELECT capture_id, flow_duration FROM flow_records),
a AS (SELECT capture_id, count(*) AS n, count_if(coalesce(flow_duration >= 0, false)) AS p, count(*) AS e FROM clamped GROUP BY capture_id)
SELECT capture_id, CAST(n AS BIGINT) AS rows, CAST(CASE WHEN e > 0 THEN p END AS BIGINT) AS passing,
       CASE WHEN e > 0 THEN CAST(p AS DOUBLE) / n END AS pass_rate,
       CASE WHEN e > 0 THEN round_even(CAST(CAST(p AS DOUBLE) / n AS DOUBLE) * 100e0 * 100e0, 0) / 100e0 END AS pass_pct
FROM a
