-- Cumulative latency counts by path and method.
SELECT url_path, http_method, le, count(*) FILTER (latency_sec <= le::DOUBLE) AS requests
FROM (SELECT DISTINCT * FROM request_log),
     unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
             '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) bounds(le)
WHERE url_path IS NOT NULL AND http_method IS NOT NULL AND latency_sec IS NOT NULL
GROUP BY ALL
