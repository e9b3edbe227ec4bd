-- Which stored counts exist for the pairs that live state does not serve.
WITH counted AS (SELECT entity_key FROM online_features WHERE event_count IS NOT NULL)
SELECT *, has_user AND has_item AND has_user_item AS covered
FROM (SELECT DISTINCT user_id, item_id,
             'user:' || user_id IN (FROM counted) AS has_user,
             'item:' || item_id IN (FROM counted) AS has_item,
             'user_item:' || user_id || ':' || item_id IN (FROM counted) AS has_user_item
      FROM event_log
      WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stream_decode_events)
        AND item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM stream_decode_events))
