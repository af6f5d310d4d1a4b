SELECT table_name, column_name,
       CASE WHEN regexp_matches(column_name, '^id$|_id$|_transactions$') THEN 'integer'
            WHEN regexp_matches(column_name, 'amount|balance') THEN 'number'
            WHEN regexp_matches(column_name, '_at$|_date$') THEN 'time' END AS reading,
       count(*) FILTER (cell IS NULL) AS null_rows, count(*) FILTER ($strip(cell) = '') AS blank_rows,
       CASE reading WHEN 'integer' THEN count($lenient(cell)) WHEN 'number' THEN count($number(cell))
            ELSE count($time(cell)) END AS readable_rows,
       count(*) - null_rows - blank_rows - readable_rows AS unreadable_rows
FROM staged_values
WHERE reading IS NOT NULL
GROUP BY table_name, column_name
