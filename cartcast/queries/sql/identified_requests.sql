-- The prediction requests that name a user and an item.
SELECT request_id, make_timestamp(epoch_us(as_of)) AS as_of, user_id, item_id
FROM predict_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL
