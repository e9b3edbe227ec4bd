-- The online store's typed values, and their age on 2025-05-06.
WITH parsed AS (
    SELECT entity_key, event_count,
           if(regexp_full_match(text, '-?\d+(\.\d+)?'),
              try_cast(regexp_extract(text, '-?\d+(\.\d{1,6})?') AS DECIMAL(30, 6)), NULL)
               AS number,
           trunc(if(abs(number) < 100000000000, number * 1000000, number * 0.001))::HUGEINT
               AS epoch,
           if(regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}'
                                      || '(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'),
              epoch_us(try_cast(regexp_extract(text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP))
              - if(regexp_matches(text, '[+-]\d\d:\d\d$'),
                   (text[-6:-4]::BIGINT * 60 + (text[-6] || text[-2:])::BIGINT) * 60000000, 0),
              NULL) AS iso,
           coalesce(epoch, iso) AS micros
    FROM (SELECT *, last_event_text AS text FROM online_features)
)
SELECT entity_key, coalesce(event_count, 0) AS event_count,
       if(micros >= epoch_us(TIMESTAMP '1678-01-01') AND micros < epoch_us(TIMESTAMP '2262-01-01'),
          make_timestamp(micros::BIGINT), NULL) AS last_event_ts,
       if(last_event_ts IS NULL, -1,
          greatest((epoch_us(TIMESTAMP '2025-05-06') - epoch_us(last_event_ts)) / 1e6, 0))
           AS seconds_since
FROM parsed
