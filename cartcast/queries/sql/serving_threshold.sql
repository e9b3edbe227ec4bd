-- Each model's threshold of greatest F1 on val, and its quality on test.
WITH best AS (
    SELECT model_name, proba AS threshold,
           2 * sum(label) OVER down / (count(*) OVER down + sum(label) OVER model) AS val_f1
    FROM score_examples WHERE split = 'val'
    WINDOW model AS (PARTITION BY model_name), down AS (model ORDER BY proba DESC)
), outcomes AS (
    SELECT model_name, threshold, val_f1,
           count(*) FILTER (split = 'test' AND proba >= threshold) AS flagged,
           count(*) FILTER (split = 'test' AND label = 1) AS bought,
           count(*) FILTER (split = 'test' AND proba >= threshold AND label = 1) AS found
    FROM (SELECT DISTINCT ON (model_name) * FROM best ORDER BY val_f1 DESC, threshold DESC)
    JOIN score_examples USING (model_name)
    GROUP BY ALL
)
SELECT model_name, threshold, val_f1, found / nullif(flagged, 0) AS test_precision,
       found / nullif(bought, 0) AS test_recall, 2 * found / nullif(flagged + bought, 0) AS test_f1
FROM outcomes
