-- The final label of every live view and cart add.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, received_ts, msg_partition, msg_offset) AS place
    FROM stream_decode_events
)
SELECT e.msg_partition, e.msg_offset, e.user_id, e.item_id, e.event_ts,
       if(p.event_ts > e.event_ts AND p.event_ts <= e.event_ts + INTERVAL 24 HOUR, 1, 0) AS label
FROM ordered e ASOF LEFT JOIN (FROM ordered WHERE event_type = 'transaction') p
  ON p.user_id = e.user_id AND p.item_id = e.item_id AND e.place < p.place
WHERE e.event_type IN ('view', 'addtocart')
