-- Views and cart adds with their split, label and features.
SELECT event_seq, user_id, item_id, event_type, event_ts,
       CASE WHEN event_ts >= max(event_ts) OVER () - INTERVAL 7 DAY THEN 'test'
            WHEN event_ts >= max(event_ts) OVER () - INTERVAL 14 DAY THEN 'val'
            ELSE 'train' END AS split,
       if(seconds_to_purchase > 0 AND seconds_to_purchase <= 86400, 1, 0) AS label,
       (event_type = 'addtocart')::INTEGER AS is_addtocart,
       user_event_count_prev, item_event_count_prev, user_item_event_count_prev,
       user_time_since_prev_event_sec, item_time_since_prev_event_sec,
       user_item_time_since_prev_event_sec
FROM history_features JOIN next_purchase USING (event_seq, user_id, item_id)
WHERE event_type IN ('view', 'addtocart')
