-- Every live view and cart add, scored from the arrivals before it.
WITH featured AS (
    SELECT msg_partition, msg_offset, (event_type = 'addtocart')::INTEGER AS is_addtocart,
           row_number() OVER u - 1 AS user_event_count_prev,
           row_number() OVER i - 1 AS item_event_count_prev,
           row_number() OVER p - 1 AS user_item_event_count_prev,
           if(row_number() OVER u = 1, -1,
              greatest((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER u)) / 1e6, 0))
               AS user_time_since_prev_event_sec,
           if(row_number() OVER i = 1, -1,
              greatest((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER i)) / 1e6, 0))
               AS item_time_since_prev_event_sec,
           if(row_number() OVER p = 1, -1,
              greatest((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER p)) / 1e6, 0))
               AS user_item_time_since_prev_event_sec
    FROM stream_decode_events
    WINDOW u AS (PARTITION BY user_id ORDER BY received_ts, msg_partition, msg_offset),
           i AS (PARTITION BY item_id ORDER BY received_ts, msg_partition, msg_offset),
           p AS (PARTITION BY user_id, item_id ORDER BY received_ts, msg_partition, msg_offset)
    QUALIFY event_type IN ('view', 'addtocart')
), placed AS (
    SELECT * EXCLUDE (inputs, edges),
           [list_max([edge FOR edge IN edges[n] IF edge <= x]) FOR x, n IN inputs] AS cell
    FROM (SELECT *, [is_addtocart, *COLUMNS('_prev')] AS inputs FROM featured)
    JOIN thresholds ON true
), margins AS (
    SELECT cell, model_name, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS proba
    FROM (SELECT DISTINCT cell FROM placed) JOIN leaf_boxes
      ON model_name = 'baseline' AND
         cell[1] >= lows[1] AND cell[1] < highs[1] AND
         cell[2] >= lows[2] AND cell[2] < highs[2] AND
         cell[3] >= lows[3] AND cell[3] < highs[3] AND
         cell[4] >= lows[4] AND cell[4] < highs[4] AND
         cell[5] >= lows[5] AND cell[5] < highs[5] AND
         cell[6] >= lows[6] AND cell[6] < highs[6] AND
         cell[7] >= lows[7] AND cell[7] < highs[7]
    GROUP BY cell, model_name
), scored AS (
    SELECT * FROM placed JOIN margins USING (cell)
)
SELECT * EXCLUDE (cell, model_name, margin) FROM scored
