SELECT TransactionID AS transaction_id, FromCardID AS from_card_id, FromUserID AS user_id,
       TransactionAmount AS amount, TransactionTimestamp AS created_at,
       CASE WHEN ExceedsTransactionThreshold AND ExceedsCardLimit THEN 'both'
            WHEN ExceedsCardLimit THEN 'card_limit' ELSE 'threshold' END AS reason
FROM fraudulent_transactions
