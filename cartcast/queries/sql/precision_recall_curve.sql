-- Each model's curve on test, one point per distinct score.
WITH points AS (
    SELECT DISTINCT model_name, dense_rank() OVER down AS point_no, proba AS threshold,
           count(*) FILTER (label = 1) OVER down AS true_positives,
           count(*) FILTER (label = 0) OVER down AS false_positives
    FROM score_examples WHERE split = 'test'
    WINDOW down AS (PARTITION BY model_name ORDER BY proba DESC)
)
SELECT *, true_positives / (true_positives + false_positives) AS precision_rate,
       true_positives / nullif(max(true_positives) OVER curve, 0) AS recall_rate,
       false_positives / nullif(max(false_positives) OVER curve, 0) AS false_positive_rate
FROM points WINDOW curve AS (PARTITION BY model_name)
