SELECT card_id, user_id, active_day,
       active_day - lag(active_day) OVER (PARTITION BY card_id ORDER BY active_day) - 1 AS idle_days,
       transaction_count, total_amount
FROM (
    SELECT CardID AS card_id, UserID AS user_id, paid_at::DATE AS active_day, count(*) AS transaction_count,
           sum(amount) AS total_amount
    FROM completed_payments
    GROUP BY ALL
)
QUALIFY idle_days >= 60
