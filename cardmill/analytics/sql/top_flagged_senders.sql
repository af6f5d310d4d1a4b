SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY flagged_count DESC, user_id)::INTEGER AS place,
       * EXCLUDE (month_start)
FROM (
    SELECT date_trunc('month', TransactionTimestamp)::DATE AS month_start, FromUserID AS user_id,
           FromUserName AS user_name, count(*) AS flagged_count, sum(TransactionAmount) AS flagged_amount,
           count(DISTINCT FromCardID) AS card_count
    FROM fraudulent_transactions
    WHERE FromUserID IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
