-- The event count and last event time of every entity.
SELECT CASE WHEN item_id IS NULL THEN 'user' WHEN user_id IS NULL THEN 'item'
            ELSE 'user_item' END AS kind,
       concat_ws(':', user_id, item_id) AS entity_id,
       count(*) AS event_count_prev,
       max(event_ts) AS last_event_ts,
       max(event_ts) AS event_timestamp
FROM usable_events
GROUP BY GROUPING SETS ((user_id), (item_id), (user_id, item_id))
