-- Each model's ROC AUC (by rank sums), average precision and log loss.
WITH clipped AS (
    SELECT *, least(greatest(proba, 1e-15), 1 - 1e-15) AS score
    FROM score_examples WHERE split <> 'train'
), ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(label) OVER down AS share
    FROM clipped
    WINDOW up AS (PARTITION BY model_name, split ORDER BY score),
           down AS (PARTITION BY model_name, split ORDER BY score DESC)
)
SELECT model_name, split, count(*) AS examples, count(*) FILTER (label = 1) AS positives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(examples - positives, 0)
           AS roc_auc,
       avg(share) FILTER (label = 1) AS pr_auc,
       -avg(ln(if(label = 1, score, 1 - score))) AS logloss
FROM ranked GROUP BY model_name, split
