-- The data lines of accepted files that are no events, by file and first fault.
SELECT file_name,
       CASE WHEN event_ts IS NULL THEN 'bad_event_ts' WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN item_id IS NULL THEN 'bad_item_id' WHEN event_type IS NULL THEN 'bad_event_type'
       END AS error,
       count(*) AS lines, min(line_no) AS first_line_no
FROM typed_csv_lines WHERE error IS NOT NULL GROUP BY ALL
