SELECT LogEntryID AS log_id, TransactionID AS transaction_id, TransactionTimestamp AS failed_at,
       LogTimestamp AS logged_at, Message AS message
FROM final_logs
JOIN unique_transactions ON TransactionID = RelatedTransactionID
WHERE TransactionStatus = 'failed' AND lower($strip(LogLevel)) = 'error'
  AND logged_at BETWEEN failed_at - INTERVAL 5 MINUTE AND failed_at + INTERVAL 1 HOUR
