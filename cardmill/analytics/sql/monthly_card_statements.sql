WITH postings AS (
    SELECT FromCardID, ToCardID, TransactionAmount AS amount, date_trunc('month', TransactionTimestamp) AS posted
    FROM unique_transactions
    WHERE TransactionStatus = 'completed' AND TransactionTimestamp <= TIMESTAMP '2024-04-10 12:00:00'
),
entries AS (
    SELECT FromCardID AS CardID, posted, amount, -1 AS sign FROM postings
    UNION ALL
    SELECT ToCardID, posted, amount, 1 FROM postings
),
months AS (SELECT range::DATE AS month_start FROM range(DATE '2023-10-01', DATE '2024-05-01', INTERVAL 1 MONTH))
SELECT CardID AS card_id, UserID AS user_id, month_start,
       round(CurrentBalance - coalesce(sum(sign * amount) FILTER (posted >= month_start), 0), 2) AS opening_balance,
       count(*) FILTER (posted = month_start AND sign < 0) AS sent_count,
       round(coalesce(sum(amount) FILTER (posted = month_start AND sign < 0), 0), 2) AS sent_amount,
       count(*) FILTER (posted = month_start AND sign > 0) AS received_count,
       round(coalesce(sum(amount) FILTER (posted = month_start AND sign > 0), 0), 2) AS received_amount,
       round(CurrentBalance - coalesce(sum(sign * amount) FILTER (posted > month_start), 0), 2) AS closing_balance
FROM final_cards CROSS JOIN months LEFT JOIN entries USING (CardID)
GROUP BY CardID, UserID, CurrentBalance, month_start
