-- The 20 items with the most rows.
SELECT (row_number() OVER (ORDER BY count(*) DESC, item_id))::INTEGER AS item_rank,
       item_id, count(*) AS event_count
FROM event_log WHERE item_id IS NOT NULL
GROUP BY item_id QUALIFY item_rank <= 20
