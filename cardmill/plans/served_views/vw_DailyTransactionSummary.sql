SELECT "TransactionDate",
       SUM(one) AS "TotalTransactions",
       SUM(amount) AS "TotalAmount",
       SUM(CASE WHEN status = {completed} THEN one ELSE 0 END) AS "SuccessfulTransactions",
       SUM(CASE WHEN status = {completed} THEN amount ELSE 0 END) AS "SuccessfulAmount",
       SUM(CASE WHEN status = {failed} THEN one ELSE 0 END) AS "FailedTransactions",
       SUM(CASE WHEN status = {failed} THEN amount ELSE 0 END) AS "FailedAmount",
       SUM(CASE WHEN status NOT IN ({completed}, {failed}) THEN one ELSE 0 END) AS "OtherStatusTransactions"
FROM (
    SELECT CAST("TransactionTimestamp" AS DATE) AS "TransactionDate", "TransactionStatus" AS status,
           "TransactionAmount" AS amount, CAST(1 AS BIGINT) AS one
    FROM {prefix}"Transactions"
) dated
GROUP BY "TransactionDate"
