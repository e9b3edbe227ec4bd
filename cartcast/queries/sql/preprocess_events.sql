-- The clean events of the delivered files.
SELECT user_id, item_id, event_type, event_ts, transaction_id
FROM typed_csv_lines
WHERE COLUMNS(['user_id', 'item_id', 'event_type', 'event_ts']) IS NOT NULL
