-- Every valid message once per entity, with the state that it leaves that entity in.
SELECT *, event_ts AS last_event_ts,
       row_number() OVER (PARTITION BY entity_key ORDER BY received_ts, msg_partition, msg_offset)
           AS event_count
FROM (SELECT *, unnest(['user:' || user_id, 'item:' || item_id,
                        'user_item:' || user_id || ':' || item_id]) AS entity_key
      FROM stream_decode_events)
