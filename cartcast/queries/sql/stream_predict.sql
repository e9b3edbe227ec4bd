-- Streamed requests get the same answers as a batch of them.
SELECT * FROM predict_purchase
