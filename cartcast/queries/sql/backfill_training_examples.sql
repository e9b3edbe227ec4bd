-- The examples that differ when they are recomputed with the delivery.
WITH together AS (
    SELECT * FROM usable_events UNION ALL BY NAME SELECT * FROM preprocess_events
), recomputed AS (
    SELECT event_seq,
           row_number() OVER u - 1 AS user_event_count_prev,
           row_number() OVER i - 1 AS item_event_count_prev,
           row_number() OVER p - 1 AS user_item_event_count_prev,
           coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER u)) / 1e6, -1)
               AS user_time_since_prev_event_sec,
           coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER i)) / 1e6, -1)
               AS item_time_since_prev_event_sec,
           coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER p)) / 1e6, -1)
               AS user_item_time_since_prev_event_sec,
           min(if(event_type = 'transaction', event_ts, NULL)) OVER (
               PARTITION BY user_id, item_id ORDER BY event_ts DESC, event_seq DESC NULLS FIRST
           ) AS bought,
           if(bought > event_ts AND bought <= event_ts + INTERVAL 24 HOUR, 1, 0) AS label
    FROM together
    WINDOW u AS (PARTITION BY user_id ORDER BY event_ts, event_seq NULLS LAST),
           i AS (PARTITION BY item_id ORDER BY event_ts, event_seq NULLS LAST),
           p AS (PARTITION BY user_id, item_id ORDER BY event_ts, event_seq NULLS LAST)
)
SELECT event_seq, was.label AS old_label, now.label, now.* EXCLUDE (event_seq, bought, label)
FROM labeled_examples was JOIN recomputed now USING (event_seq)
WHERE was.label <> now.label
   OR was.user_event_count_prev <> now.user_event_count_prev
   OR was.item_event_count_prev <> now.item_event_count_prev
   OR was.user_item_event_count_prev <> now.user_item_event_count_prev
   OR was.user_time_since_prev_event_sec <> now.user_time_since_prev_event_sec
   OR was.item_time_since_prev_event_sec <> now.item_time_since_prev_event_sec
   OR was.user_item_time_since_prev_event_sec <> now.user_item_time_since_prev_event_sec
