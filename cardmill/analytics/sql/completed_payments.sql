SELECT UserID, CardID, CreditLimit, TransactionID, TransactionAmount AS amount, TransactionTimestamp AS paid_at
FROM unique_transactions
JOIN final_cards ON CardID = FromCardID
WHERE TransactionStatus = 'completed'
