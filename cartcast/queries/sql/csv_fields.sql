-- Every delivered line as a list of unquoted fields.
WITH trimmed AS (
    SELECT file_name, line_no,
           regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS line
    FROM event_csv_lines
)
SELECT file_name, line_no, line,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM trimmed
