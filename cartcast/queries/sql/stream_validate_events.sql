-- The verdict on every live message.
SELECT msg_partition, msg_offset, error IS NULL AS accepted, error FROM judged_messages
