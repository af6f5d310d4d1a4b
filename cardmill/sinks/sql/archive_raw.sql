SELECT file_id, file_name, octet_length(content) AS byte_count, sha256(content) AS sha256
FROM landing_files
WHERE content IS NOT NULL
