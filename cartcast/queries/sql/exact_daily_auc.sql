-- Each model's ROC AUC per day, by rank sums.
WITH ranked AS (
    SELECT model_name, event_ts::DATE AS event_date, label,
           (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM score_examples JOIN labeled_examples USING (event_seq, label)
    WINDOW up AS (PARTITION BY model_name, event_ts::DATE ORDER BY proba)
)
SELECT model_name, event_date, count(*) AS examples, count(*) FILTER (label = 1) AS positives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(examples - positives, 0)
           AS roc_auc
FROM ranked GROUP BY model_name, event_date
