SELECT id, transaction_id, nullif(log_message, '') AS log_message, created_at,
       strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at_text, nullif(log_level, '') AS log_level
FROM clean_logs
