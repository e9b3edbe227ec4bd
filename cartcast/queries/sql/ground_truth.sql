-- What each user bought in the backtest's week.
SELECT user_id,
       list_sort(list(DISTINCT item_id) FILTER (
           event_type = 'transaction' AND event_ts BETWEEN window_start AND window_end
       )) AS item_ids,
       bool_and(event_ts >= window_start) AS is_cold
FROM usable_events JOIN evaluation_window ON true
GROUP BY user_id HAVING len(item_ids) > 0
