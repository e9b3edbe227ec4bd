-- Traffic, error and score figures per five minutes.
SELECT window_start, requests, errors, p.scores, positives, mean_proba, last_proba
FROM request_error_rates JOIN positive_rate p USING (window_start, requests)
LEFT JOIN score_signals USING (window_start)
