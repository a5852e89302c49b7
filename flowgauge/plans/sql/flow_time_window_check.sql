-- Flows with unreadable timestamps or outside their capture's collection window.
WITH p AS (SELECT capture_id, coalesce(try_strptime(trim(timestamp, ' 	
'), '%d/%m/%Y %I:%M:%S %p'), try_strptime(trim(timestamp, ' 	
'), '%Y-%m-%d %H:%M:%S.%f'),
                                       try_strptime(trim(timestamp, ' 	
'), '%d/%m/%Y %H:%M')) AS ts FROM flow_records)
SELECT p.capture_id, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(ts IS NULL) AS BIGINT) AS unparsed,
       CAST(count_if(ts < c.collected_from) AS BIGINT) AS before_window, CAST(count_if(ts > c.collected_to) AS BIGINT) AS after_window,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM p LEFT JOIN captures c ON p.capture_id = c.capture_id GROUP BY p.capture_id
