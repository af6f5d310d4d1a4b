SELECT t.*, t.amount > 15000 AS exceeds_transaction_threshold,
       (c.limit_amount > 0 AND t.amount > c.limit_amount) IS TRUE AS exceeds_card_limit,
       coalesce(c.limit_amount, 0) AS card_limit
FROM (
    SELECT row_pos, $lenient(id) AS id, $lenient(from_card_id) AS from_card_id,
           $lenient(to_card_id) AS to_card_id, $money(amount) AS amount, lower($strip(status)) AS status,
           $time(created_at) AS created_at, $strip(transaction_type) AS transaction_type
    FROM stg_transactions
) t
LEFT JOIN clean_cards c ON c.id = t.from_card_id
WHERE t.id IS NOT NULL AND t.from_card_id IS NOT NULL AND t.created_at IS NOT NULL
