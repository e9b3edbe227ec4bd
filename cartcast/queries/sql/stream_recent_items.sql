-- The recent lists of the users with a live event, over log and stream together.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, event_seq NULLS LAST,
                                          received_ts, msg_partition, msg_offset) AS place
    FROM (FROM usable_events UNION ALL BY NAME FROM stream_decode_events)
    WHERE user_id IN (SELECT user_id FROM stream_decode_events)
)
SELECT user_id, list(item_id ORDER BY place DESC)[:50] AS item_ids
FROM (SELECT user_id, item_id, max(place) AS place FROM ordered GROUP BY ALL)
GROUP BY user_id
