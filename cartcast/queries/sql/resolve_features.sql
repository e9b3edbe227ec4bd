-- The feature vector that each prediction request is served with.
WITH valid AS (
    SELECT * REPLACE (coalesce(is_addtocart, 0) AS is_addtocart)
    FROM predict_requests WHERE coalesce(is_addtocart, 0) IN (0, 1)
), sourced AS (
    SELECT *, if('user:' || user_id IN (SELECT entity_key FROM stream_live_features)
                 OR 'item:' || item_id IN (SELECT entity_key FROM stream_live_features),
                 'realtime', 'snapshot') AS feature_source
    FROM valid WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), featured AS (
    SELECT request_id, feature_source, is_addtocart,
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
    FROM sourced r
    LEFT JOIN serving_state u ON u.entity_key = 'user:' || r.user_id
        AND u.source = r.feature_source
    LEFT JOIN serving_state i ON i.entity_key = 'item:' || r.item_id
        AND i.source = r.feature_source
    LEFT JOIN serving_state p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
        AND p.source = r.feature_source
    UNION ALL
    SELECT request_id, 'manual', is_addtocart, COLUMNS('_prev')
    FROM valid WHERE (user_id IS NULL OR item_id IS NULL) AND COLUMNS('_prev') IS NOT NULL
)
SELECT request_id, feature_source,
       CASE WHEN asked.is_addtocart NOT IN (0, 1) THEN 'bad_is_addtocart'
            WHEN feature_source IS NULL THEN 'missing_features' END AS error,
       featured.* EXCLUDE (request_id, feature_source)
FROM predict_requests asked LEFT JOIN featured USING (request_id)
