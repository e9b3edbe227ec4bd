-- The stored log per day, before and after the delivery is appended.
SELECT event_ts::DATE AS event_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       count(DISTINCT user_id) AS users_after
FROM (SELECT event_ts, user_id, false AS added FROM usable_events
      UNION ALL SELECT event_ts, user_id, true FROM preprocess_events)
GROUP BY ALL
