-- Each model's test metrics with some of the history replaced by "no history".
WITH blanked AS (
    SELECT missing, label, is_addtocart,
           if(missing IN ('user', 'both'), 0, user_event_count_prev)
               AS user_event_count_prev,
           if(missing IN ('item', 'both'), 0, item_event_count_prev)
               AS item_event_count_prev,
           if(missing <> 'none', 0, user_item_event_count_prev)
               AS user_item_event_count_prev,
           if(missing IN ('user', 'both'), -1, user_time_since_prev_event_sec)
               AS user_time_since_prev_event_sec,
           if(missing IN ('item', 'both'), -1, item_time_since_prev_event_sec)
               AS item_time_since_prev_event_sec,
           if(missing <> 'none', -1, user_item_time_since_prev_event_sec)
               AS user_item_time_since_prev_event_sec
    FROM labeled_examples, (VALUES ('none'), ('user'), ('item'), ('both')) cases(missing)
    WHERE split = 'test'
), placed AS (
    SELECT * EXCLUDE (inputs, edges),
           [list_max([edge FOR edge IN edges[n] IF edge <= x]) FOR x, n IN inputs] AS cell
    FROM (SELECT *, [is_addtocart, *COLUMNS('_prev')] AS inputs FROM blanked)
    JOIN thresholds ON true
), margins AS (
    SELECT cell, model_name, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS proba
    FROM (SELECT DISTINCT cell FROM placed) JOIN leaf_boxes
      ON cell[1] >= lows[1] AND cell[1] < highs[1] AND
         cell[2] >= lows[2] AND cell[2] < highs[2] AND
         cell[3] >= lows[3] AND cell[3] < highs[3] AND
         cell[4] >= lows[4] AND cell[4] < highs[4] AND
         cell[5] >= lows[5] AND cell[5] < highs[5] AND
         cell[6] >= lows[6] AND cell[6] < highs[6] AND
         cell[7] >= lows[7] AND cell[7] < highs[7]
    GROUP BY cell, model_name
), scored AS (
    SELECT * FROM placed JOIN margins USING (cell)
), clipped AS (
    SELECT *, least(greatest(proba, 1e-15), 1 - 1e-15) AS score
    FROM scored
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(label) OVER down AS share
    FROM clipped
    WINDOW up AS (PARTITION BY model_name, missing ORDER BY score),
           down AS (PARTITION BY model_name, missing ORDER BY score DESC)
)
SELECT model_name, missing, count(*) AS examples, count(*) FILTER (label = 1) AS positives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(examples - positives, 0)
           AS roc_auc,
       avg(share) FILTER (label = 1) AS pr_auc,
       -avg(ln(if(label = 1, score, 1 - score))) AS logloss
FROM ranked GROUP BY model_name, missing
