SELECT row_pos, $strict(id) AS TransactionID, $strict(from_card_id) AS FromCardID,
       $strict(to_card_id) AS ToCardID, $number(amount) AS TransactionAmount,
       lower(trim(left(status, 50), ' ')) AS TransactionStatus, $time(created_at) AS TransactionTimestamp,
       trim(transaction_type, ' ') AS TransactionType
FROM stg_transactions
WHERE TransactionID IS NOT NULL AND TransactionAmount IS NOT NULL AND TransactionTimestamp IS NOT NULL
