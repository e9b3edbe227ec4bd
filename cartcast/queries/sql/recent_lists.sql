-- Each user's 50 latest distinct items.
SELECT user_id, list(item_id ORDER BY event_ts DESC, event_seq DESC)[:50] AS item_ids
FROM (SELECT * FROM usable_events
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY event_ts DESC, event_seq DESC) = 1)
GROUP BY user_id
