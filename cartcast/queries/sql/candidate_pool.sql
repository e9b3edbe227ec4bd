-- Each user's pool for ten recommendations.
SELECT user_id, pool[:100] AS item_ids, recent_count FROM uncut_pools
