-- The other models' gains over the baseline on test.
SELECT m.model_name, m.examples, m.roc_auc - b.roc_auc AS roc_auc_gain,
       m.pr_auc - b.pr_auc AS pr_auc_gain, b.logloss - m.logloss AS logloss_reduction
FROM classifier_metrics m JOIN classifier_metrics b USING (split)
WHERE split = 'test' AND b.model_name = 'baseline' AND m.model_name <> 'baseline'
