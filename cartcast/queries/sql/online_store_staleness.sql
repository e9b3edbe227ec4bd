-- The online store's keys compared with fresh snapshots.
WITH compared AS (
    SELECT split_part(entity_key, ':', 1) AS kind,
           (epoch_us(s.event_timestamp) - epoch_us(o.event_timestamp)) / 1e6 AS lag_sec,
           CASE WHEN o.event_timestamp IS NULL THEN 'missing'
                WHEN s.event_timestamp IS NULL THEN 'orphan'
                WHEN lag_sec > 0 THEN 'behind' ELSE 'current' END AS status
    FROM online_features o FULL JOIN keyed_snapshots s USING (entity_key)
)
SELECT kind, status, count(*) AS key_count,
       avg(lag_sec) FILTER (status = 'behind') AS mean_lag_sec,
       max(lag_sec) FILTER (status = 'behind') AS max_lag_sec
FROM compared GROUP BY ALL
