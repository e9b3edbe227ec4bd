-- The ordered candidates of every valid recommendation request.
WITH listed AS (
    SELECT request_id, request_mode, is_addtocart, candidates,
           CASE request_mode WHEN 'candidate_item_ids' THEN candidate_item_ids
                WHEN 'candidates' THEN [c.item_id FOR c IN candidates]
                ELSE pool[:greatest(10 * v.top_k, 50)] END AS items
    FROM recommend_requests JOIN validate_recommend_requests v USING (request_id)
    LEFT JOIN uncut_pools USING (user_id)
    WHERE error IS NULL
)
SELECT request_id, candidate_pos, item_id,
       coalesce(if(candidates IS NULL, is_addtocart, candidates[candidate_pos].is_addtocart), 0)
           AS is_addtocart,
       request_mode
FROM (SELECT *, unnest(items) AS item_id, generate_subscripts(items, 1)::INTEGER AS candidate_pos
      FROM listed)
