SELECT table_id, member.key AS code, member.value ->> '$' AS column_name
FROM map_entries, json_each(entry, '$.columns') member
