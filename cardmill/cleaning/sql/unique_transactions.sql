SELECT * EXCLUDE (row_pos)
FROM candidate_transactions
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY TransactionID)
