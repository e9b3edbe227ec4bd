-- The mean and the last score per five minutes.
SELECT window_start, count(*) AS scores, avg(proba) AS mean_proba,
       last(proba ORDER BY ts, request_id, place) AS last_proba
FROM served_scores GROUP BY window_start
