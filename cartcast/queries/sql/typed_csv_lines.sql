-- The values in every data line of the accepted files; null where a field is unusable.
WITH parsed AS (
    SELECT l.file_name, l.line_no,
           nullif(l.fields[list_position(h.fields, 'event')], '') AS event_type,
           [if(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(trim(field) AS BIGINT), NULL)
            FOR field IN [l.fields[list_position(h.fields, name)]
                          FOR name IN ['visitorid', 'itemid', 'timestamp', 'transactionid']]] AS n
    FROM csv_fields l
    JOIN csv_fields h ON h.file_name = l.file_name AND h.line_no = 1
    JOIN check_raw_files f ON f.file_name = l.file_name AND f.status = 'ok'
    WHERE l.line_no <> 1
)
SELECT file_name, line_no, n[1] AS user_id, n[2] AS item_id, event_type,
       if(n[3] BETWEEN -9223372036854 AND 9223372036854, make_timestamp(n[3] * 1000), NULL)
           AS event_ts,
       n[4] AS transaction_id
FROM parsed
