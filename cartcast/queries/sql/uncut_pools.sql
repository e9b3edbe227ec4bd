-- For every known or requesting user: recent items, then all other popular ones.
SELECT user_id, len(recent)::INTEGER AS recent_count,
       recent || [item FOR item IN popular IF NOT list_contains(recent, item)] AS pool
FROM (SELECT user_id, coalesce(item_ids, []) AS recent
      FROM recent_lists
      FULL JOIN (SELECT DISTINCT user_id FROM recommend_requests WHERE user_id IS NOT NULL)
      USING (user_id)),
     (SELECT coalesce(list(item_id ORDER BY item_rank), []) AS popular FROM rank_popular_items)
