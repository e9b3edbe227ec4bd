-- The typed events of the valid live messages.
SELECT * EXCLUDE (error) FROM judged_messages WHERE error IS NULL
