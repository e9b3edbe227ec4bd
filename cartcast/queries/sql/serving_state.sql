-- Live state and snapshots, under the name of the feature source that each is.
SELECT 'realtime' AS source, entity_key, event_count, last_event_ts FROM stream_live_features
UNION ALL
SELECT 'snapshot', entity_key, event_count, last_event_ts FROM keyed_snapshots
