SELECT date_trunc('month', TransactionTimestamp)::DATE AS month_start, lower(CardType) AS card_type,
       lower(TransactionType) AS transaction_type, count(*) AS total_count,
       count(*) FILTER (TransactionStatus = 'completed') AS completed_count,
       coalesce(sum(TransactionAmount) FILTER (TransactionStatus = 'completed'), 0) AS completed_amount,
       count(*) FILTER (TransactionStatus = 'failed') AS failed_count,
       coalesce(sum(TransactionAmount) FILTER (TransactionStatus = 'failed'), 0) AS failed_amount,
       count(TransactionStatus) - completed_count - failed_count AS other_count,
       count(*) FILTER (ExceedsTransactionThreshold OR ExceedsCardLimit) AS flagged_count
FROM final_transactions
LEFT JOIN final_cards ON CardID = FromCardID
GROUP BY month_start, card_type, transaction_type
