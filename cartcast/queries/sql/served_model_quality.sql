-- Each model's served predictions against the purchases of the next 24 hours, week by week.
WITH served AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(served_ts)) AS served_ts)
    FROM prediction_log
    WHERE COLUMNS(['served_ts', 'model_name', 'user_id', 'item_id', 'proba']) IS NOT NULL
), outcomes AS (
    SELECT model_name, date_trunc('week', served_ts)::DATE AS week_start, proba,
           least(greatest(proba, 1e-15), 1 - 1e-15) AS score,
           proba >= coalesce(threshold, 0.5) AS is_flagged,
           coalesce(served_ts + INTERVAL 24 HOUR <= (SELECT max(event_ts) FROM usable_events), false)
               AS is_settled,
           EXISTS (FROM usable_events e
                   WHERE event_type = 'transaction' AND e.user_id = s.user_id
                     AND e.item_id = s.item_id AND event_ts > served_ts
                     AND event_ts <= served_ts + INTERVAL 24 HOUR) AS bought
    FROM served s
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           avg(bought::INTEGER) OVER down AS share
    FROM outcomes
    WINDOW up AS (PARTITION BY model_name, week_start, is_settled ORDER BY score),
           down AS (PARTITION BY model_name, week_start, is_settled ORDER BY score DESC)
)
SELECT model_name, week_start,
       count(*) FILTER (NOT is_settled) AS pending,
       count(*) FILTER (is_settled) AS settled,
       count(*) FILTER (is_settled AND bought) AS purchases,
       count(*) FILTER (is_settled AND is_flagged) AS flagged,
       count(*) FILTER (is_settled AND is_flagged AND bought) AS flagged_purchases,
       avg(proba) FILTER (is_settled) AS mean_proba,
       (avg(mid_rank) FILTER (is_settled AND bought) - (purchases + 1) / 2)
           / nullif(settled - purchases, 0) AS roc_auc,
       avg(share) FILTER (is_settled AND bought) AS pr_auc,
       -avg(ln(if(bought, score, 1 - score))) FILTER (is_settled) AS logloss
FROM ranked GROUP BY model_name, week_start
