-- Cumulative score counts per five minutes.
SELECT window_start, le, count(*) FILTER (proba <= le::DOUBLE) AS scores,
       scores / 300 AS scores_per_sec
FROM served_scores, (SELECT printf('%.1f', tenth / 10) AS le FROM range(11) tenths(tenth))
GROUP BY window_start, le
