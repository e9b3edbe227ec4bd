-- Each feature's means and greatest distance in distribution from train.
WITH observed AS (
    UNPIVOT (SELECT split, COLUMNS('is_addtocart|_prev')::DOUBLE FROM labeled_examples)
    ON COLUMNS(* EXCLUDE (split)) INTO NAME feature VALUE x
), paired AS (
    SELECT later, feature, x, split = 'train' AS is_train
    FROM observed JOIN (VALUES ('val'), ('test')) splits(later) ON split IN ('train', later)
), shares AS (
    SELECT *, sum(is_train::INTEGER) OVER up / nullif(trained, 0)
              - sum((NOT is_train)::INTEGER) OVER up / nullif(others, 0) AS gap
    FROM paired
    JOIN (SELECT later, feature, count_if(is_train) AS trained, count_if(NOT is_train) AS others
          FROM paired GROUP BY ALL) USING (later, feature)
    WINDOW up AS (PARTITION BY later, feature ORDER BY x)
)
SELECT later AS split, feature, avg(x) FILTER (is_train) AS train_mean,
       avg(x) FILTER (NOT is_train) AS split_mean, max(abs(gap)) AS max_cdf_gap
FROM shares GROUP BY ALL HAVING max_cdf_gap IS NOT NULL
