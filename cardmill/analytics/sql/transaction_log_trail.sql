SELECT TransactionID AS transaction_id, TransactionStatus AS status, count(LogEntryID) AS log_count,
       count(*) FILTER (lower($strip(LogLevel)) = 'error') AS error_count,
       min(LogTimestamp) AS first_log_at, max(LogTimestamp) AS last_log_at,
       list(Message ORDER BY LogTimestamp DESC NULLS LAST, LogEntryID DESC)[1] AS last_message
FROM final_transactions
LEFT JOIN final_logs ON RelatedTransactionID = TransactionID
WHERE TransactionStatus = 'failed' OR ExceedsTransactionThreshold OR ExceedsCardLimit
GROUP BY TransactionID, TransactionStatus
