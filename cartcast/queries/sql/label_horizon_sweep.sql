-- Positive rates and unsettled labels at several horizons.
SELECT split, horizon_hours, count(*) AS examples,
       count(*) FILTER (seconds_to_purchase > 0 AND seconds_to_purchase <= horizon_hours * 3600)
           AS positives,
       positives / examples AS pos_rate,
       count(*) FILTER (seconds_to_purchase IS NULL AND event_ts + to_hours(horizon_hours)
                            > (SELECT max(event_ts) FROM usable_events)) AS cut_short
FROM labeled_examples JOIN next_purchase USING (event_seq),
     (VALUES (1), (6), (24), (72), (168)) horizons(horizon_hours)
GROUP BY split, horizon_hours
