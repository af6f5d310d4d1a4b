SELECT *
FROM (
    SELECT row_pos, $lenient(id) AS id, $lenient(user_id) AS user_id, $strip(card_number) AS card_number,
           $money(balance) AS balance, $time(created_at) AS created_at, $strip(card_type) AS card_type,
           $money(limit_amount) AS limit_amount, lower($strip(status)) AS status,
           $strip(is_blocked) AS is_blocked
    FROM stg_cards
)
WHERE id IS NOT NULL AND user_id IS NOT NULL AND card_number IS NOT NULL
