-- Request ids received more than once.
SELECT request_id, count(*) AS copies, min(received_ns) AS received_ns
FROM search_requests GROUP BY request_id HAVING count(*) > 1
