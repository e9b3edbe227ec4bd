-- Served probabilities against the purchases of the next 24 hours.
WITH served AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(ts)) AS ts, user_id, item_id,
           probas[1] AS proba
    FROM request_log
    WHERE url_path = '/predict_proba' AND http_method = 'POST' AND http_status = 200
), outcomes AS (
    SELECT proba, list_min([b FOR b IN range(11) IF proba <= b / 10])::INTEGER AS bucket,
           EXISTS (FROM usable_events e
                   WHERE event_type = 'transaction' AND e.user_id = s.user_id
                     AND e.item_id = s.item_id
                     AND event_ts > ts AND event_ts <= ts + INTERVAL 24 HOUR) AS came_true
    FROM served s
    WHERE COLUMNS(*) IS NOT NULL
      AND ts + INTERVAL 24 HOUR <= (SELECT max(event_ts) FROM usable_events)
)
SELECT bucket, count(*) AS predictions, count(*) FILTER (came_true) AS purchases,
       avg(proba) AS mean_proba, purchases / predictions AS purchase_rate
FROM outcomes GROUP BY bucket
