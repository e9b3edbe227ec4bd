-- The logged events that have a user, an item and a time (as UTC).
SELECT event_seq, user_id, item_id, event_type, make_timestamp(epoch_us(event_ts)) AS event_ts,
       CASE event_type WHEN 'transaction' THEN 5 WHEN 'addtocart' THEN 3 ELSE 1 END AS weight
FROM event_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL
