-- Each hour's 20 heaviest items among the live events.
WITH totals AS (
    SELECT date_trunc('hour', event_ts) AS window_start, item_id, count(*) AS events,
           sum(CASE event_type WHEN 'transaction' THEN 5 WHEN 'addtocart' THEN 3 ELSE 1 END)::DOUBLE
               AS weight
    FROM stream_decode_events GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY weight DESC, item_id))::INTEGER
           AS item_rank,
       item_id, weight, events
FROM totals QUALIFY item_rank <= 20
