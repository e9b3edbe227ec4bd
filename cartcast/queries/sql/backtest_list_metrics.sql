-- The quality of each of those lists at 5, 10 and 20.
SELECT ranker, week, as_of, user_id, k, truth_size,
       count(*) FILTER (hit) AS hits,
       hits / k AS precision_at_k,
       hits / truth_size AS recall_at_k,
       (hits > 0)::DOUBLE AS hit_rate_at_k,
       sum(if(hit, hits_so_far / item_rank, 0)) / least(truth_size, k) AS ap_at_k
FROM (SELECT *, count(*) FILTER (hit) OVER (PARTITION BY ranker, week, user_id ORDER BY item_rank)
                    AS hits_so_far
      FROM backtest_lists)
JOIN (VALUES (5), (10), (20)) cuts(k) ON item_rank <= k
GROUP BY ranker, week, as_of, user_id, k, truth_size
