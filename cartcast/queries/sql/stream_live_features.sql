-- Live state after the last message.
SELECT entity_key, split_part(entity_key, ':', 1) AS kind, count(*) AS event_count,
       arg_max(event_ts, event_count) AS last_event_ts, max(event_ts) AS max_event_ts
FROM live_updates GROUP BY entity_key
