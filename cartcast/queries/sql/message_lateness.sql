-- Each partition's missing offsets, refused messages and late events.
SELECT msg_partition, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - messages AS missing_offsets,
       count(error) AS rejected,
       count(*) FILTER (delay < 0) AS from_the_future,
       count(*) FILTER (delay > 60) AS over_a_minute,
       count(*) FILTER (delay > 3600) AS over_an_hour,
       count(*) FILTER (delay > 86400) AS over_a_day,
       max(delay) AS max_delay_sec
FROM (SELECT *, if(error IS NULL, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6, NULL) AS delay
      FROM judged_messages)
GROUP BY msg_partition
