SELECT *
FROM (
    SELECT row_pos, $lenient(id) AS id, $lenient(card_id) AS card_id, $lenient(from_card_id) AS from_card_id,
           $money(amount) AS amount, $time(scheduled_date) AS scheduled_date, lower($strip(status)) AS status
    FROM stg_scheduled_payments
)
WHERE id IS NOT NULL AND from_card_id IS NOT NULL AND scheduled_date IS NOT NULL
