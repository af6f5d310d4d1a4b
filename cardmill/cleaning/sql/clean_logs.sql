SELECT * EXCLUDE (row_pos)
FROM (
    SELECT row_pos, $lenient(id) AS id, $lenient(transaction_id) AS transaction_id,
           $strip(log_message) AS log_message, $time(created_at) AS created_at,
           $strip(log_level) AS log_level
    FROM stg_logs
)
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id) OR count(id) OVER () = 0
