-- Each day's rows, and how many of them have each flaw.
WITH flagged AS (
    SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL AS usable,
           row_number() OVER (PARTITION BY user_id, item_id, event_type, event_ts, transaction_id
                              ORDER BY event_seq) AS copy_no,
           max(if(item_id IS NOT NULL, event_ts, NULL))
               OVER (PARTITION BY user_id ORDER BY event_seq) AS latest_logged
    FROM event_log
)
SELECT coalesce(strftime(make_timestamp(epoch_us(event_ts)), '%Y-%m-%d'), 'unknown') AS event_day,
       count(*) AS events,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (coalesce(event_type, '')
                        NOT IN ('view', 'addtocart', 'favorite', 'transaction')) AS unknown_type,
       count(*) FILTER (copy_no > 1) AS repeated,
       count(*) FILTER (usable AND event_ts < latest_logged) AS out_of_order
FROM flagged GROUP BY ALL
