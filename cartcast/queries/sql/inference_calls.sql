-- Each prediction or recommendation call once, with its five-minute window.
SELECT DISTINCT request_id, make_timestamp(epoch_us(ts)) AS ts, http_status, latency_sec,
       time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))) AS window_start,
       [p FOR p IN coalesce(probas, []) IF p IS NOT NULL] AS served
FROM request_log
WHERE ts IS NOT NULL AND http_method = 'POST' AND url_path IN ('/predict_proba', '/recommend')
  AND http_status <> 422
