-- Served features against the true history of log and stream together.
WITH timelines AS (
    SELECT entity_key, event_ts AS last_event_ts,
           sum(count(*)) OVER (PARTITION BY entity_key ORDER BY event_ts) AS event_count
    FROM (SELECT event_ts, unnest(['user:' || user_id, 'item:' || item_id,
                                   'user_item:' || user_id || ':' || item_id]) AS entity_key
          FROM (FROM usable_events UNION ALL BY NAME FROM stream_decode_events))
    GROUP BY entity_key, event_ts
), truths AS (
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
    ASOF LEFT JOIN timelines u ON u.entity_key = 'user:' || r.user_id
        AND r.as_of > u.last_event_ts
    ASOF LEFT JOIN timelines i ON i.entity_key = 'item:' || r.item_id
        AND r.as_of > i.last_event_ts
    ASOF LEFT JOIN timelines p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
        AND r.as_of > p.last_event_ts
)
SELECT feature_source, feature, count(*) AS requests,
       count(*) FILTER (abs(served - truth) > 0.0005) AS mismatches,
       avg(abs(served - truth)) AS mean_abs_diff
FROM (UNPIVOT (FROM resolve_features) ON COLUMNS('_prev') INTO NAME feature VALUE served)
JOIN (UNPIVOT truths ON COLUMNS('_prev')::DOUBLE INTO NAME feature VALUE truth)
USING (request_id, feature)
WHERE feature_source IN ('realtime', 'snapshot') GROUP BY ALL
