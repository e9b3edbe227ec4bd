-- The production model's top 20 for each buyer of the last week.
SELECT user_id, item_rank, item_id, candidate_pos, proba, hit
FROM backtest_lists WHERE ranker = 'model:baseline' AND week = 0
