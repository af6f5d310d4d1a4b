SELECT TransactionID AS transaction_id, lag(TransactionID) OVER alike AS previous_id,
       FromCardID AS from_card_id, ToCardID AS to_card_id, TransactionAmount AS amount,
       TransactionTimestamp AS created_at
FROM unique_transactions
WHERE TransactionStatus = 'completed' AND TransactionAmount > 0
  AND FromCardID IS NOT NULL AND ToCardID IS NOT NULL
WINDOW alike AS (
    PARTITION BY FromCardID, ToCardID, TransactionAmount ORDER BY TransactionTimestamp, TransactionID
)
QUALIFY lag(TransactionTimestamp) OVER alike >= TransactionTimestamp - INTERVAL 60 SECOND
