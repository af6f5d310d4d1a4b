SELECT table_id, entry ->> 'table' AS table_name, entry ->> 'file' AS file_name
FROM map_entries
WHERE regexp_full_match(table_id, '[0-9]+')
