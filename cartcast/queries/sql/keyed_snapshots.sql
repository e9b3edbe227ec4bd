-- The snapshots under the keys that serving uses.
SELECT kind || ':' || entity_id AS entity_key, event_count_prev AS event_count,
       last_event_ts, event_timestamp
FROM build_feature_snapshots
