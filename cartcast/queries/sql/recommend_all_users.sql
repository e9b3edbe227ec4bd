-- Every known user's ten best items at the end of the log.
WITH pooled AS (
    SELECT user_id, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS candidate_pos,
           (SELECT max(event_ts) FROM usable_events) AS as_of
    FROM candidate_pool WHERE recent_count > 0
), featured AS (
    SELECT r.*, 0 AS is_addtocart,
           coalesce(u.event_count, 0) AS user_event_count_prev,
           coalesce(i.event_count, 0) AS item_event_count_prev,
           coalesce(p.event_count, 0) AS user_item_event_count_prev,
           if(u.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(u.last_event_ts)) / 1e6, 0))
               AS user_time_since_prev_event_sec,
           if(i.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(i.last_event_ts)) / 1e6, 0))
               AS item_time_since_prev_event_sec,
           if(p.last_event_ts IS NULL, -1,
              greatest((epoch_us(as_of) - epoch_us(p.last_event_ts)) / 1e6, 0))
               AS user_item_time_since_prev_event_sec
    FROM pooled r
    LEFT JOIN keyed_snapshots u ON u.entity_key = 'user:' || r.user_id
    LEFT JOIN keyed_snapshots i ON i.entity_key = 'item:' || r.item_id
    LEFT JOIN keyed_snapshots p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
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
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY proba DESC, candidate_pos))::INTEGER
           AS item_rank,
       item_id, proba
FROM scored QUALIFY item_rank <= 10
