SELECT TransactionID AS transaction_id, count(*) AS row_count,
       count(DISTINCT (FromCardID, ToCardID, TransactionAmount, TransactionStatus, TransactionTimestamp,
                       TransactionType)) AS versions,
       list(TransactionStatus ORDER BY row_pos)[1] AS first_status,
       list(TransactionStatus ORDER BY row_pos)[-1] AS last_status,
       arg_min(TransactionAmount, row_pos) AS first_amount, arg_max(TransactionAmount, row_pos) AS last_amount
FROM candidate_transactions
GROUP BY TransactionID
HAVING versions > 1
