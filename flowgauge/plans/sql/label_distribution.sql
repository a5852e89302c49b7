-- Count and shares of each raw label per capture.
WITH c AS (SELECT capture_id, label, count(*) AS k FROM flow_records GROUP BY capture_id, label),
t AS (SELECT capture_id, sum(k) AS n, sum(CASE WHEN label IS NOT NULL THEN k END) AS nl FROM c GROUP BY capture_id)
SELECT c.capture_id, c.label, CAST(c.k AS BIGINT) AS label_count, CAST(c.k AS DOUBLE) / t.n AS share_of_rows,
       CAST(c.k AS DOUBLE) / t.nl AS share_of_labelled
FROM c JOIN t ON c.capture_id = t.capture_id WHERE c.label IS NOT NULL
