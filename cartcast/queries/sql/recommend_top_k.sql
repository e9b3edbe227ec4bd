-- The ranked items of every valid recommendation request.
WITH asked AS (
    SELECT c.*, user_id, as_of,
           candidates[candidate_pos].user_event_count_prev,
           candidates[candidate_pos].item_event_count_prev,
           candidates[candidate_pos].user_item_event_count_prev,
           candidates[candidate_pos].user_time_since_prev_event_sec,
           candidates[candidate_pos].item_time_since_prev_event_sec,
           candidates[candidate_pos].user_item_time_since_prev_event_sec
    FROM resolve_candidates c JOIN recommend_requests USING (request_id)
), sourced AS (
    SELECT *, if('user:' || user_id IN (SELECT entity_key FROM stream_live_features)
                 OR 'item:' || item_id IN (SELECT entity_key FROM stream_live_features),
                 'realtime', 'snapshot') AS feature_source
    FROM asked WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), featured AS (
    SELECT request_id, candidate_pos, feature_source, is_addtocart,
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
    FROM sourced r
    LEFT JOIN serving_state u ON u.entity_key = 'user:' || r.user_id
        AND u.source = r.feature_source
    LEFT JOIN serving_state i ON i.entity_key = 'item:' || r.item_id
        AND i.source = r.feature_source
    LEFT JOIN serving_state p ON p.entity_key = 'user_item:' || r.user_id || ':' || r.item_id
        AND p.source = r.feature_source
    UNION ALL
    SELECT request_id, candidate_pos, 'manual', is_addtocart, COLUMNS('_prev')
    FROM asked WHERE (user_id IS NULL OR item_id IS NULL) AND COLUMNS('_prev') IS NOT NULL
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
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY proba DESC, candidate_pos))::INTEGER
           AS item_rank,
       user_id, item_id, proba, feature_source, request_mode,
       (count(*) OVER (PARTITION BY request_id))::INTEGER AS num_candidates
FROM scored JOIN resolve_candidates USING (request_id, candidate_pos)
JOIN recommend_requests USING (request_id)
QUALIFY item_rank <= coalesce(top_k, 10)
