WITH split AS (
    SELECT file_name, line, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field:
               nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
               AS fields
    FROM station_files
),
picked AS (
    SELECT b.file_name,
           list_transform(['STATION', 'DATE', 'REPORT_TYPE', 'WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP',
                           'AA1', 'REM'], lambda name: b.fields[list_position(h.fields, name)]) AS v
    FROM split b JOIN split h ON h.file_name = b.file_name AND h.is_header
    WHERE NOT b.is_header AND b.line <> ''
)
SELECT file_name, v[1] AS station, v[2] AS observed_at, v[3] AS report_type, v[4] AS wnd, v[5] AS cig,
       v[6] AS vis, v[7] AS tmp, v[8] AS dew, v[9] AS slp, v[10] AS aa1, v[11] AS rem
FROM picked
