-- The production model's mean list quality at four weekly cutoffs.
SELECT as_of AS cutoff_ts, k, count(*) AS users_evaluated,
       avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
       avg(hit_rate_at_k) AS hit_rate_at_k, avg(ap_at_k) AS map_at_k
FROM backtest_list_metrics WHERE ranker = 'model:baseline' AND week > 0 GROUP BY ALL
