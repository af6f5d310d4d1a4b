SELECT entry.key AS table_id, entry.value AS entry
FROM column_map, json_each(body) entry
WHERE map_name = 'current' AND json_type(entry.value, '$.columns') = 'OBJECT'
