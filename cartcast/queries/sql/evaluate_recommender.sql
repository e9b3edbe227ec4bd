-- The production model's mean list quality in the last week.
SELECT k, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(hit_rate_at_k) AS hit_rate_at_k, avg(ap_at_k) AS map_at_k,
       count(*) AS users_evaluated, window_start, window_end, 200 AS pool_limit
FROM ranking_metrics_per_user JOIN evaluation_window ON true
GROUP BY k, window_start, window_end
