SELECT transaction_id,
       CASE WHEN id IS NULL THEN 'absent' WHEN exceeds_transaction_threshold OR exceeds_card_limit THEN 'flagged'
            ELSE 'clear' END AS rules_verdict,
       CASE WHEN TransactionID IS NULL THEN 'absent'
            WHEN ExceedsTransactionThreshold OR ExceedsCardLimit THEN 'flagged'
            ELSE 'clear' END AS warehouse_verdict,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM fraud_detection) THEN 'flagged'
            ELSE 'clear' END AS generic_verdict
FROM (SELECT DISTINCT $lenient(id) AS transaction_id FROM stg_transactions)
LEFT JOIN clean_transactions ON id = transaction_id
LEFT JOIN final_transactions ON TransactionID = transaction_id
WHERE transaction_id IS NOT NULL AND (rules_verdict <> warehouse_verdict OR rules_verdict <> generic_verdict)
