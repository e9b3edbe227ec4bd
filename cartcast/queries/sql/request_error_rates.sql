-- Calls and errors per five minutes.
SELECT window_start, count(*) AS requests, count(*) FILTER (http_status >= 500) AS errors,
       requests / 300 AS requests_per_sec, errors / 300 AS errors_per_sec,
       100 * errors / requests AS error_pct
FROM inference_calls GROUP BY window_start
