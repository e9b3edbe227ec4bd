-- What the log knew strictly before each request.
SELECT request_id,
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
ASOF LEFT JOIN entity_timelines u ON u.entity_key = 'user:' || r.user_id
    AND r.as_of > u.last_event_ts
ASOF LEFT JOIN entity_timelines i ON i.entity_key = 'item:' || r.item_id
    AND r.as_of > i.last_event_ts
ASOF LEFT JOIN entity_timelines p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
    AND r.as_of > p.last_event_ts
