-- The quality of the production model's list for each buyer of the last week.
SELECT * EXCLUDE (ranker, week, as_of)
FROM backtest_list_metrics WHERE ranker = 'model:baseline' AND week = 0
