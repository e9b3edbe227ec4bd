-- How many of the last week's purchases the pools hold.
WITH per_user AS (
    SELECT top_k, greatest(10 * top_k, 50) AS pool_limit, len(truth) AS bought,
           len(list_intersect(truth, recent)) AS in_recent,
           len(list_intersect(truth, pool[:pool_limit])) AS in_pool
    FROM backtest_pools, (VALUES (5), (10), (20), (100)) sizes(top_k)
    WHERE week = 0
)
SELECT top_k, pool_limit, sum(bought)::BIGINT AS truth_pairs, sum(in_recent)::BIGINT AS from_recent,
       sum(in_pool - in_recent)::BIGINT AS from_popular, sum(bought - in_pool)::BIGINT AS missed,
       avg(in_pool / bought) AS mean_recall
FROM per_user GROUP BY ALL
