-- Interpolated latency percentiles per five minutes.
SELECT window_start, count(*) AS timed_requests, quantile_cont(latency_sec, 0.5) AS p50,
       quantile_cont(latency_sec, 0.95) AS p95, quantile_cont(latency_sec, 0.99) AS p99
FROM inference_calls WHERE latency_sec IS NOT NULL GROUP BY window_start
