-- The 500 heaviest items of the last 90 days.
SELECT (row_number() OVER (ORDER BY sum(weight) DESC, item_id))::INTEGER AS item_rank,
       item_id, sum(weight)::DOUBLE AS weight
FROM usable_events
WHERE event_ts >= (SELECT max(event_ts) FROM usable_events) - INTERVAL 90 DAY
GROUP BY item_id QUALIFY item_rank <= 500
