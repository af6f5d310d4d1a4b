SELECT * EXCLUDE (row_pos)
FROM (
    SELECT row_pos, $lenient(id) AS id, $strip(report_type) AS report_type, $time(created_at) AS created_at,
           $lenient(total_transactions) AS total_transactions,
           $lenient(flagged_transactions) AS flagged_transactions, $number(total_amount) AS total_amount
    FROM stg_reports
)
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id) OR count(id) OVER () = 0
