-- Count and share of each raw label over all captures.
SELECT label, CAST(count(*) AS BIGINT) AS label_count, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM flow_records WHERE label IS NOT NULL GROUP BY label
