-- Spells of attack flows on one target, separated by pauses of more than an hour.
WITH p AS (SELECT *, coalesce(try_strptime(trim(timestamp, E' \t\r\n'), '%d/%m/%Y %I:%M:%S %p'), try_strptime(trim(timestamp, E' \t\r\n'), '%Y-%m-%d %H:%M:%S.%f'),
                              try_strptime(trim(timestamp, E' \t\r\n'), '%d/%m/%Y %H:%M')) AS started
           FROM flow_records WHERE contains(lower(label), 'ddos') AND dst_ip IS NOT NULL),
f AS (SELECT *, started + to_microseconds(greatest(coalesce(flow_duration, 0), 0)) AS ended FROM p WHERE started IS NOT NULL),
g AS (SELECT *, max(ended) OVER (PARTITION BY capture_id, dst_ip ORDER BY started, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM f),
e AS (SELECT *, count_if(busy IS NULL OR started > busy + INTERVAL 1 HOUR) OVER (PARTITION BY capture_id, dst_ip ORDER BY started, ended
                                                                                 ROWS UNBOUNDED PRECEDING) AS episode FROM g)
SELECT capture_id, dst_ip, min(started) AS started_at, max(ended) AS ended_at, count(*) AS flows, count(DISTINCT src_ip) AS sources,
       CAST(sum(greatest(coalesce(tot_fwd_pkts, 0), 0) + greatest(coalesce(tot_bwd_pkts, 0), 0)) AS BIGINT) AS packets
FROM e GROUP BY capture_id, dst_ip, episode
