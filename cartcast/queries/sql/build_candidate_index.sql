-- The recent lists and the popular list.
SELECT 'user:' || user_id AS list_key, item_ids FROM recent_lists
UNION ALL
SELECT 'popular', list(item_id ORDER BY item_rank) FROM rank_popular_items
