-- Each entity's state after every instant at which it had an event.
SELECT entity_key, event_ts AS last_event_ts,
       (sum(count(*)) OVER (PARTITION BY entity_key ORDER BY event_ts))::BIGINT AS event_count
FROM (SELECT event_ts, unnest(['user:' || user_id, 'item:' || item_id,
                               'user_item:' || user_id || ':' || item_id]) AS entity_key
      FROM usable_events)
GROUP BY entity_key, event_ts
