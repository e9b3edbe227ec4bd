-- The message of every valid logged event.
SELECT event_seq, user_id::VARCHAR AS msg_key,
       printf('{"user_id":%d,"item_id":%d,"event_type":"%s","event_ts":"%s","session_id":null}',
              user_id, item_id, event_type,
              replace(strftime(coalesce(make_timestamp(epoch_us(event_ts)), TIMESTAMP '2025-05-06'),
                               '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')) AS msg_value
FROM event_log
WHERE user_id >= 0 AND item_id >= 0
  AND event_type IN ('view', 'addtocart', 'favorite', 'transaction')
