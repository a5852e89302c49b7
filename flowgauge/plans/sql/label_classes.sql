-- Each distinct raw label with its tags and 0/1 encodings.
SELECT label, CAST(count(*) AS BIGINT) AS rows,
       coalesce(contains(lower(label), 'ddos'), false) AS ddos_tag, coalesce(contains(lower(label), 'benign'), false) AS benign_tag,
       CAST(coalesce(contains(lower(label), 'ddos'), false) AS INTEGER) AS label_class,
       CAST(coalesce(contains(label, 'DDoS'), false) AS INTEGER) AS label_strict
FROM flow_records GROUP BY label
