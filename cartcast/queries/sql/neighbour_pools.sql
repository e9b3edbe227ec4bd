-- Each test-week buyer's pools without and with neighbours, and their features, on the grown log.
WITH grown AS (
    SELECT user_id, item_id, event_type, event_ts, [0, event_seq] AS tie FROM usable_events
    UNION ALL
    SELECT user_id, item_id, event_type, event_ts, [1, item_id] FROM preprocess_events
), buyers AS (
    SELECT user_id, window_start AS as_of, list(DISTINCT item_id) AS truth
    FROM grown JOIN evaluation_window
      ON event_type = 'transaction' AND event_ts BETWEEN window_start AND window_end
    GROUP BY ALL
), history AS (
    SELECT grown.*, max(event_ts) OVER () AS latest,
           row_number() OVER (ORDER BY event_ts DESC, tie DESC) AS age,
           (epoch_us(window_start) - epoch_us(event_ts)) / 1e6 AS seconds
    FROM grown JOIN evaluation_window ON event_ts < window_start
), listed AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY min(age)) AS place
    FROM history GROUP BY user_id, item_id QUALIFY place <= 50
), companions AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS shared_users
    FROM listed a JOIN listed b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) <= 20
), weights AS (
    SELECT item_id,
           sum(CASE event_type WHEN 'transaction' THEN 5 WHEN 'addtocart' THEN 3 ELSE 1 END) AS total
    FROM history WHERE event_ts >= latest - INTERVAL 90 DAY
    GROUP BY item_id ORDER BY total DESC, item_id LIMIT 500
), offers AS (
    SELECT user_id, item_id, [1, place] AS precedence FROM buyers JOIN listed USING (user_id)
    UNION ALL
    SELECT user_id, neighbour_id, [2, -sum(shared_users)]
    FROM buyers JOIN listed USING (user_id) JOIN companions USING (item_id)
    GROUP BY user_id, neighbour_id
    UNION ALL
    SELECT user_id, item_id, [3, -total] FROM buyers, weights
), pooled AS (
    SELECT retrieval, user_id, item_id,
           row_number() OVER (PARTITION BY retrieval, user_id ORDER BY min(precedence), item_id)
               AS candidate_pos
    FROM offers JOIN (VALUES ('plain'), ('neighbours')) kinds(retrieval)
      ON retrieval = 'neighbours' OR precedence[1] <> 2
    GROUP BY retrieval, user_id, item_id QUALIFY candidate_pos <= 200
)
SELECT pooled.*, len(truth) AS truth_size, list_contains(truth, item_id) AS hit,
       [0, coalesce(u.n, 0), coalesce(i.n, 0), coalesce(p.n, 0),
        coalesce(u.since, -1), coalesce(i.since, -1), coalesce(p.since, -1)] AS inputs
FROM pooled JOIN buyers USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n, min(seconds) AS since FROM history GROUP BY ALL) u
    USING (user_id)
LEFT JOIN (SELECT item_id, count(*) AS n, min(seconds) AS since FROM history GROUP BY ALL) i
    USING (item_id)
LEFT JOIN (SELECT user_id, item_id, count(*) AS n, min(seconds) AS since FROM history GROUP BY ALL) p
    USING (user_id, item_id)
