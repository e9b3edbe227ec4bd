-- Snapshots and live state added up.
SELECT entity_key, coalesce(s.event_count, 0) AS snapshot_count,
       coalesce(l.event_count, 0) AS live_count, snapshot_count + live_count AS event_count,
       greatest(s.last_event_ts, l.max_event_ts) AS last_event_ts
FROM keyed_snapshots s FULL JOIN stream_live_features l USING (entity_key)
