-- Each listed user's pool in every valid index document.
WITH entries AS (
    SELECT doc_id, unnest(user_ids) AS user_id, unnest(item_lists) AS recent_items,
           generate_subscripts(user_ids, 1) AS place, popular_items,
           greatest(10 * pool_multiplier, min_pool_size, 1) AS pool_limit
    FROM parsed_index_documents
), latest AS (
    SELECT *, recent_items || popular_items AS offered FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, user_id)
)
SELECT doc_id, user_id, recent_items, pool_limit,
       [item FOR item, n IN offered IF list_position(offered, item) = n][:pool_limit] AS pool
FROM latest
