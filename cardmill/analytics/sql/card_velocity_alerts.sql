SELECT TransactionID AS transaction_id, FromCardID AS card_id, TransactionTimestamp AS created_at,
       count(*) OVER recent AS window_count,
       count(*) FILTER (TransactionStatus = 'failed') OVER recent AS failed_count
FROM unique_transactions
WHERE FromCardID IS NOT NULL
WINDOW recent AS (PARTITION BY FromCardID ORDER BY TransactionTimestamp RANGE INTERVAL 10 MINUTE PRECEDING)
QUALIFY window_count >= 5
