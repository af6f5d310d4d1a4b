SELECT transaction_id, from_card_id, user_id, 'Amount exceeds card limit' AS reason, 'flagged' AS status,
       created_at
FROM (
    SELECT $lenient(id) AS transaction_id, $lenient(from_card_id) AS from_card_id, $money(amount) AS amount,
           $time(created_at) AS created_at
    FROM stg_transactions
)
JOIN (
    SELECT $lenient(id) AS from_card_id, $lenient(user_id) AS user_id, $money(limit_amount) AS allowed
    FROM stg_cards
) USING (from_card_id)
WHERE amount > allowed
