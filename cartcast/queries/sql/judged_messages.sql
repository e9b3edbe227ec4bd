-- Every live message with its typed fields and its first fault.
WITH payloads AS (
    SELECT *, try(decode(msg_value)) AS raw,
           if(json_valid(raw), if(json_type(raw) = 'OBJECT', raw::JSON, NULL), NULL) AS doc,
           doc ->> 'event_ts' AS text
    FROM event_messages
), typed AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(received_ts)) AS received_ts, doc,
           if(json_type(doc, 'user_id') LIKE '%BIGINT', try_cast(doc ->> 'user_id' AS BIGINT), NULL)
               AS user_id,
           if(json_type(doc, 'item_id') LIKE '%BIGINT', try_cast(doc ->> 'item_id' AS BIGINT), NULL)
               AS item_id,
           doc ->> 'event_type' AS event_type,
           make_timestamp(
               if(regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}'
                                          || '(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'),
                  epoch_us(try_cast(regexp_extract(text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP))
                  - if(regexp_matches(text, '[+-]\d\d:\d\d$'),
                       (text[-6:-4]::BIGINT * 60 + (text[-6] || text[-2:])::BIGINT) * 60000000, 0),
                  NULL)) AS event_ts,
           if(json_type(doc, 'session_id') = 'VARCHAR', doc ->> 'session_id', NULL) AS session_id
    FROM payloads
)
SELECT * EXCLUDE (doc),
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(['user_id', 'item_id', 'event_type', 'event_ts', 'session_id'],
                                  json_keys(doc)) THEN 'unknown_field'
            WHEN (doc ->> 'user_id') IS NULL OR (doc ->> 'item_id') IS NULL
              OR event_type IS NULL OR (doc ->> 'event_ts') IS NULL THEN 'missing_field'
            WHEN coalesce(user_id, -1) < 0 THEN 'bad_user_id'
            WHEN coalesce(item_id, -1) < 0 THEN 'bad_item_id'
            WHEN event_type NOT IN ('view', 'addtocart', 'favorite', 'transaction')
                THEN 'bad_event_type'
            WHEN event_ts IS NULL THEN 'bad_event_ts' END AS error
FROM typed
