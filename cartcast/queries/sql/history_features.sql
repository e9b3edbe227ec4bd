-- The counts and recency just before every usable event.
SELECT event_seq, user_id, item_id, event_type, event_ts,
       row_number() OVER u - 1 AS user_event_count_prev,
       row_number() OVER i - 1 AS item_event_count_prev,
       row_number() OVER p - 1 AS user_item_event_count_prev,
       coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER u)) / 1e6, -1)
           AS user_time_since_prev_event_sec,
       coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER i)) / 1e6, -1)
           AS item_time_since_prev_event_sec,
       coalesce((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER p)) / 1e6, -1)
           AS user_item_time_since_prev_event_sec
FROM usable_events
WINDOW u AS (PARTITION BY user_id ORDER BY event_ts, event_seq),
       i AS (PARTITION BY item_id ORDER BY event_ts, event_seq),
       p AS (PARTITION BY user_id, item_id ORDER BY event_ts, event_seq)
