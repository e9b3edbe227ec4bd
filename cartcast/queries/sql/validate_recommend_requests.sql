-- Each recommendation request's mode, or its first fault.
WITH checked AS (
    SELECT *, CASE
        WHEN top_k < 1 OR top_k > 100 THEN 'bad_top_k'
        WHEN is_addtocart NOT IN (0, 1) THEN 'bad_is_addtocart'
        WHEN len(candidate_item_ids) NOT BETWEEN 1 AND 1000
          OR list_count(candidate_item_ids) < len(candidate_item_ids) THEN 'bad_item_ids'
        WHEN len(candidates) NOT BETWEEN 1 AND 1000
          OR len([1 FOR c IN candidates IF c.item_id IS NULL OR c.is_addtocart NOT IN (0, 1)]) > 0
            THEN 'bad_candidates'
        WHEN candidate_item_ids IS NOT NULL AND candidates IS NOT NULL THEN 'both_lists'
        WHEN user_id IS NOT NULL THEN NULL
        WHEN candidate_item_ids IS NULL AND candidates IS NULL THEN 'no_user'
        WHEN candidates IS NULL OR len([1 FOR c IN candidates IF list_count([
                c.user_event_count_prev,
                c.item_event_count_prev,
                c.user_item_event_count_prev,
                c.user_time_since_prev_event_sec,
                c.item_time_since_prev_event_sec,
                c.user_item_time_since_prev_event_sec]) < 6]) > 0 THEN 'missing_features'
        END AS error
    FROM recommend_requests
)
SELECT request_id, coalesce(top_k, 10) AS top_k,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN candidate_item_ids IS NOT NULL THEN 'candidate_item_ids'
            WHEN candidates IS NOT NULL THEN 'candidates'
            ELSE 'generated_recent_and_popular' END AS request_mode,
       error
FROM checked
