-- The production model's mean list quality, and the pools' recall, without and with neighbours.
WITH placed AS (
    SELECT * EXCLUDE (inputs, edges),
           [list_max([edge FOR edge IN edges[n] IF edge <= x]) FOR x, n IN inputs] AS cell
    FROM neighbour_pools JOIN thresholds ON true
), margins AS (
    SELECT cell, 1 / (1 + exp(-sum(leaf_value))) AS proba
    FROM (SELECT DISTINCT cell FROM placed) JOIN leaf_boxes
      ON cell[1] >= lows[1] AND cell[1] < highs[1] AND
         cell[2] >= lows[2] AND cell[2] < highs[2] AND
         cell[3] >= lows[3] AND cell[3] < highs[3] AND
         cell[4] >= lows[4] AND cell[4] < highs[4] AND
         cell[5] >= lows[5] AND cell[5] < highs[5] AND
         cell[6] >= lows[6] AND cell[6] < highs[6] AND
         cell[7] >= lows[7] AND cell[7] < highs[7]
    WHERE model_name = 'baseline' GROUP BY cell
), ranked AS (
    SELECT *, row_number() OVER best AS item_rank, count(*) FILTER (hit) OVER best AS hits_so_far
    FROM placed JOIN margins USING (cell)
    WINDOW best AS (PARTITION BY retrieval, user_id ORDER BY proba DESC, candidate_pos)
), lists AS (
    SELECT retrieval, k, truth_size, count(*) FILTER (hit) AS pooled_hits,
           count(*) FILTER (hit AND item_rank <= k) AS hits,
           sum(if(hit AND item_rank <= k, hits_so_far / item_rank, 0)) AS precisions
    FROM ranked, (VALUES (5), (10), (20)) cuts(k)
    GROUP BY retrieval, k, user_id, truth_size
)
SELECT retrieval, k, window_start, window_end, count(*) AS users_evaluated,
       avg(pooled_hits / truth_size) AS pool_recall, avg(hits / k) AS precision_at_k,
       avg(hits / truth_size) AS recall_at_k, avg((hits > 0)::DOUBLE) AS hit_rate_at_k,
       avg(precisions / least(truth_size, k)) AS map_at_k
FROM lists JOIN evaluation_window ON true
GROUP BY retrieval, k, window_start, window_end
