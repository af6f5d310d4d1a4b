SELECT * EXCLUDE (row_pos)
FROM complete_scheduled_payments
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id)
