-- Each request's features from final live state.
WITH looked_up AS (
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
    LEFT JOIN stream_live_features u ON u.entity_key = 'user:' || r.user_id
    LEFT JOIN stream_live_features i ON i.entity_key = 'item:' || r.item_id
    LEFT JOIN stream_live_features p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
)
SELECT request_id, hit, if(hit, COLUMNS('.*_prev.*'), NULL) AS "\0" FROM looked_up
