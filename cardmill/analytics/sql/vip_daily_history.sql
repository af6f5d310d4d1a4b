SELECT run_at::DATE AS run_day,
       ['Flagged VIP', 'High Balance VIP', 'High Volume VIP', 'High Frequency VIP', 'Regular'][
           list_position([IsVIP, TotalBalance > 50000, volume > 100000, payments > 50, true], true)
       ] AS vip_category,
       count(*) AS user_count, sum(volume) AS window_amount
FROM (
    SELECT run_at, u.UserID, IsVIP, TotalBalance, coalesce(sum(amount), 0) AS volume, count(amount) AS payments
    FROM (
        SELECT *, unnest(generate_series(
            TIMESTAMP '2024-01-01 12:00:00', TIMESTAMP '2024-04-10 12:00:00', INTERVAL 1 DAY
        )) AS run_at
        FROM final_users
    ) u
    LEFT JOIN completed_payments p
        ON p.UserID = u.UserID AND paid_at BETWEEN run_at - INTERVAL 90 DAY AND run_at
    GROUP BY ALL
)
GROUP BY ALL
