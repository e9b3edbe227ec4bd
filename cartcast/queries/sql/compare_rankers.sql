-- Every ranker's mean list quality in the last week, for known and cold users.
SELECT ranker, is_cold, k, count(*) AS users,
       avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(hit_rate_at_k) AS hit_rate_at_k, avg(ap_at_k) AS map_at_k
FROM backtest_list_metrics JOIN ground_truth USING (user_id)
WHERE week = 0 GROUP BY ALL
