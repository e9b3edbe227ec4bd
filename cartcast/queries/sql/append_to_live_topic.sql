-- The messages that the topic gains from the log and from each delivered file.
WITH offered AS (
    SELECT 'log' AS producer, event_seq AS producer_seq, msg_key, msg_value FROM publish_events
    UNION ALL
    SELECT 'file:' || file_name, line_no, user_id::VARCHAR,
           printf('{"user_id":%d,"item_id":%d,"event_type":"%s","event_ts":"%s","session_id":null}',
                  user_id, item_id, event_type,
                  replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', ''))
    FROM typed_csv_lines
    WHERE user_id >= 0 AND item_id >= 0 AND event_ts IS NOT NULL
      AND event_type IN ('view', 'addtocart', 'favorite', 'transaction')
), ends AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM event_messages GROUP BY ALL
    UNION ALL
    SELECT 0, -1 WHERE NOT EXISTS (FROM event_messages)
), keyed AS (
    SELECT *, ('0x' || md5(msg_key)[:7])::BIGINT % (SELECT count(*) FROM ends) AS place FROM offered
)
SELECT producer, producer_seq, msg_partition,
       last_offset + row_number() OVER (PARTITION BY place ORDER BY producer, producer_seq)
           AS msg_offset,
       msg_key, msg_value
FROM keyed
JOIN (SELECT *, row_number() OVER (ORDER BY msg_partition) - 1 AS place FROM ends) USING (place)
