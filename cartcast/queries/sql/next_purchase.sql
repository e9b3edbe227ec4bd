-- Every usable event with its pair's first purchase at or after it.
SELECT e.event_seq, e.user_id, e.item_id, min(p.event_ts) AS next_purchase_ts,
       (epoch_us(min(p.event_ts)) - epoch_us(e.event_ts)) / 1e6 AS seconds_to_purchase
FROM usable_events e
LEFT JOIN (SELECT * FROM usable_events WHERE event_type = 'transaction') p
       ON p.user_id = e.user_id AND p.item_id = e.item_id
      AND (p.event_ts > e.event_ts OR (p.event_ts = e.event_ts AND p.event_seq >= e.event_seq))
GROUP BY e.event_seq, e.user_id, e.item_id, e.event_ts
