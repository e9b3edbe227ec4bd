-- The online store after the load of 2025-04-01 to 2025-05-05.
WITH stored AS (
    SELECT entity_key, o.event_count, last_event_ts,
           make_timestamp(epoch_us(event_timestamp)) AS event_timestamp
    FROM online_features o JOIN read_online_features USING (entity_key)
), versions AS (
    SELECT *, false AS offered FROM stored
    UNION ALL
    SELECT *, true FROM keyed_snapshots
    WHERE event_timestamp BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2025-05-05'
)
SELECT entity_key,
       CASE WHEN NOT offered THEN 'kept'
            WHEN count(*) OVER (PARTITION BY entity_key) = 2 THEN 'updated'
            ELSE 'inserted' END AS action,
       event_count, last_event_ts, event_timestamp
FROM versions
QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY event_timestamp DESC, offered DESC) = 1
