-- The figures of the trailing five minutes, every 15 seconds.
SELECT time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * step) AS window_end,
       count(*) / 300 AS requests_per_sec,
       count(*) FILTER (http_status >= 500) / 300 AS errors_per_sec,
       100 * count(*) FILTER (http_status >= 500) / count(*) AS error_pct,
       quantile_cont(latency_sec, 0.95) AS latency_p95,
       100 * sum(len([p FOR p IN served IF p >= 0.5])) / count(*) AS positive_pct,
       sum(list_sum(served)) / nullif(sum(len(served)), 0) AS mean_proba,
       last(served[-1] ORDER BY ts, request_id) FILTER (len(served) > 0) AS last_proba
FROM inference_calls, range(1, 21) steps(step)
GROUP BY window_end
