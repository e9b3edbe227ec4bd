-- The snapshots that the delivery touches, after it is merged in.
WITH added AS (
    SELECT kind, entity_id, count(*) AS added_events, max(event_ts) AS latest
    FROM (SELECT event_ts, unnest(['user', 'item', 'user_item']) AS kind,
                 unnest([user_id::VARCHAR, item_id::VARCHAR, user_id || ':' || item_id])
                     AS entity_id
          FROM preprocess_events)
    GROUP BY ALL
)
SELECT kind, entity_id, if(s.event_count_prev IS NULL, 'inserted', 'updated') AS action,
       added_events, coalesce(s.event_count_prev, 0) + added_events AS event_count_prev,
       greatest(s.last_event_ts, latest) AS last_event_ts
FROM added LEFT JOIN build_feature_snapshots s USING (kind, entity_id)
