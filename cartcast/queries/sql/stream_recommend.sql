-- Streamed requests get the same lists as a batch of them.
SELECT * FROM recommend_top_k
