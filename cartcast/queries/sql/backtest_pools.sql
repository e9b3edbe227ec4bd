-- Each buyer's truth and uncut pool, for the last week (week 0) and four rolling ones.
WITH buyers AS (
    SELECT 0 AS week, window_start AS as_of, user_id, item_ids AS truth
    FROM ground_truth JOIN evaluation_window ON true
    UNION ALL
    SELECT week, as_of, user_id, list(DISTINCT item_id)
    FROM (SELECT week, window_end - to_days(7 * week) AS as_of
          FROM evaluation_window, (VALUES (1), (2), (3), (4)) weeks(week))
    JOIN usable_events
      ON event_type = 'transaction' AND event_ts >= as_of AND event_ts < as_of + INTERVAL 7 DAY
    GROUP BY ALL
), history AS (
    SELECT *, max(event_ts) OVER (PARTITION BY week) AS latest,
           row_number() OVER (PARTITION BY week, user_id, item_id
                              ORDER BY event_ts DESC, event_seq DESC) AS age
    FROM (SELECT DISTINCT week, as_of FROM buyers) JOIN usable_events ON event_ts < as_of
), recents AS (
    SELECT week, user_id, list(item_id ORDER BY event_ts DESC, event_seq DESC)[:50] AS items
    FROM history WHERE age = 1 GROUP BY ALL
), populars AS (
    SELECT week, list(item_id ORDER BY weight DESC, item_id)[:500] AS popular
    FROM (SELECT week, item_id, sum(weight) AS weight FROM history
          WHERE event_ts >= latest - INTERVAL 90 DAY GROUP BY ALL)
    GROUP BY week
)
SELECT *, recent || [item FOR item IN popular IF NOT list_contains(recent, item)] AS pool
FROM (SELECT buyers.*, coalesce(items, []) AS recent, popular
      FROM buyers JOIN populars USING (week) LEFT JOIN recents USING (week, user_id))
