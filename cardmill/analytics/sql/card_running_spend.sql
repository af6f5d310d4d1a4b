SELECT TransactionID AS transaction_id, CardID AS card_id, paid_at AS created_at, amount,
       sum(amount) OVER (PARTITION BY CardID, date_trunc('month', paid_at) ORDER BY paid_at, TransactionID)
           AS month_to_date,
       CreditLimit > 0 AND month_to_date - CreditLimit > 0.005 AS over_limit
FROM completed_payments
