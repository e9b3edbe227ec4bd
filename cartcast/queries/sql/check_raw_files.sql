-- Whether each delivered file has a usable header.
WITH files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines,
           any_value(fields) FILTER (line_no = 1 AND line <> '') AS header
    FROM csv_fields GROUP BY file_name
), checked AS (
    SELECT *, [name FOR name IN ['event', 'itemid', 'timestamp', 'visitorid']
               IF NOT list_contains(coalesce(header, []), name)] AS missing_columns
    FROM files
)
SELECT file_name,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       missing_columns,
       list_contains(coalesce(header, []), 'transactionid') AS has_transaction_id,
       data_lines
FROM checked
