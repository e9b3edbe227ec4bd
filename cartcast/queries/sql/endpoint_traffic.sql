-- Requests and total latency by path, method and status.
SELECT url_path, http_method, http_status, count(*) AS requests,
       coalesce(sum(latency_sec), 0) AS latency_sum_sec
FROM (SELECT DISTINCT * FROM request_log)
WHERE url_path IS NOT NULL AND http_method IS NOT NULL AND http_status IS NOT NULL
GROUP BY ALL
