SELECT * EXCLUDE (row_pos)
FROM complete_transactions
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id)
