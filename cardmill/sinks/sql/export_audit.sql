SELECT nullif(source_file, '') AS source_file, strftime(retrieved_at, '%Y-%m-%d %H:%M:%S') AS retrieved_at,
       if(a.errors > 0, 0, total_rows) AS total_rows, if(a.errors > 0, 0, processed_rows) AS processed_rows,
       if(a.errors > 0, 1, 0)::BIGINT AS errors, if(a.errors > 0, 'error download', 'loaded') AS notes
FROM retrieveinfo a
