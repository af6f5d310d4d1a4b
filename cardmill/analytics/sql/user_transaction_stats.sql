SELECT UserID, sum(amount) AS TotalAmountLast90Days, count(*) AS TxCountLast90Days
FROM completed_payments
WHERE paid_at >= TIMESTAMP '2024-01-11 12:00:00'
GROUP BY UserID
