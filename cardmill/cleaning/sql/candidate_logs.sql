SELECT row_pos, $strict(id) AS LogEntryID, $strict(transaction_id) AS RelatedTransactionID,
       log_message AS Message, $time(created_at) AS LogTimestamp, log_level AS LogLevel
FROM stg_logs
WHERE LogEntryID IS NOT NULL
