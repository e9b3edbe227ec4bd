-- The backtest's week, with the events before it and the purchases in it.
SELECT window_start, window_end,
       count(*) FILTER (event_ts < window_start) AS history_events,
       count(*) FILTER (event_type = 'transaction' AND event_ts BETWEEN window_start AND window_end)
           AS window_purchases
FROM usable_events,
     (SELECT min(event_ts) AS window_start, max(event_ts) AS window_end
      FROM labeled_examples WHERE split = 'test')
GROUP BY ALL
