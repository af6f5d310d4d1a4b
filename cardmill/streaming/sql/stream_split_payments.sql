SELECT FromCardID AS card_id,
       time_bucket(INTERVAL 15 MINUTE, TransactionTimestamp) - to_minutes(earlier) AS window_start,
       count(*) AS transaction_count, sum(TransactionAmount) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM unique_transactions)
WHERE TransactionStatus = 'completed' AND FromCardID IS NOT NULL
  AND TransactionAmount > 0 AND TransactionAmount <= 15000
GROUP BY ALL
HAVING total_amount - 15000 > 0.005
