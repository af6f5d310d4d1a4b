SELECT $lenient(id) AS card_id, 'Negative balance' AS reason, TIMESTAMP '2024-04-10 12:00:00' AS blocked_at
FROM stg_cards
WHERE $number(balance) < 0
