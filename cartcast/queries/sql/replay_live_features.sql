-- Each request's features from the messages received before it.
WITH states AS (
    SELECT entity_key, received_ts, event_count, last_event_ts FROM live_updates
    QUALIFY event_count = max(event_count) OVER (PARTITION BY entity_key, received_ts)
), looked_up AS (
    SELECT request_id, coalesce(u.entity_key, i.entity_key) IS NOT NULL AS hit,
           coalesce(u.event_count, 0) AS user_event_count_prev,
           coalesce(i.event_count, 0) AS item_event_count_prev,
           coalesce(p.event_count, 0) AS user_item_event_count_prev,
           if(u.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(u.last_event_ts)) / 1e6, 0))
               AS user_time_since_prev_event_sec,
           if(i.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(i.last_event_ts)) / 1e6, 0))
               AS item_time_since_prev_event_sec,
           if(p.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(p.last_event_ts)) / 1e6, 0))
               AS user_item_time_since_prev_event_sec
    FROM identified_requests r
    ASOF LEFT JOIN states u ON u.entity_key = 'user:' || r.user_id
        AND r.as_of > u.received_ts
    ASOF LEFT JOIN states i ON i.entity_key = 'item:' || r.item_id
        AND r.as_of > i.received_ts
    ASOF LEFT JOIN states p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
        AND r.as_of > p.received_ts
)
SELECT request_id, hit, if(hit, COLUMNS('.*_prev.*'), NULL) AS "\0" FROM looked_up
