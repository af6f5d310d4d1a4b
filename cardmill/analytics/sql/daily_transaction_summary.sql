SELECT TransactionTimestamp::DATE AS TransactionDate, count(*) AS TotalTransactions, sum(amount) AS TotalAmount,
       count(*) FILTER (status = 'completed') AS SuccessfulTransactions,
       coalesce(sum(amount) FILTER (status = 'completed'), 0) AS SuccessfulAmount,
       count(*) FILTER (status = 'failed') AS FailedTransactions,
       coalesce(sum(amount) FILTER (status = 'failed'), 0) AS FailedAmount,
       count(status) - SuccessfulTransactions - FailedTransactions AS OtherStatusTransactions
FROM (SELECT *, TransactionAmount AS amount, TransactionStatus AS status FROM unique_transactions)
GROUP BY TransactionDate
