-- The decisions of four gate policies.
WITH policies AS (
    SELECT prefer_tuned, minimum::DOUBLE AS minimum,
           if(prefer_tuned AND 'tuned' IN (SELECT model_name FROM model_trees), 'tuned', 'baseline')
               AS chosen
    FROM (VALUES (false), (true)) preferences(prefer_tuned), (VALUES (0.0), (0.5)) floors(minimum)
)
SELECT prefer_tuned, minimum, chosen AS model_name,
       if(chosen = 'tuned', 'final_test_pr_auc', 'val_pr_auc') AS metric_name,
       pr_auc AS metric_value, coalesce(pr_auc >= minimum, false) AS passed
FROM policies LEFT JOIN classifier_metrics m
  ON m.model_name = chosen AND split = if(chosen = 'tuned', 'test', 'val')
