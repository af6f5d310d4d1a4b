SELECT p.id AS payment_id, from_card_id, scheduled_date, amount,
       sum(amount) OVER (PARTITION BY from_card_id ORDER BY scheduled_date, p.id) AS due_so_far,
       CASE WHEN c.id IS NULL THEN 'unknown_card'
            WHEN c.status IN ('blocked', 'inactive', 'expired') THEN 'card_blocked'
            WHEN limit_amount > 0 AND amount > limit_amount THEN 'over_limit'
            WHEN due_so_far - balance > 0.005 THEN 'short_of_funds'
            ELSE 'ok' END AS outlook
FROM clean_scheduled_payments p
LEFT JOIN clean_cards c ON c.id = from_card_id
WHERE p.status = 'pending' AND scheduled_date >= TIMESTAMP '2024-04-10 12:00:00'
