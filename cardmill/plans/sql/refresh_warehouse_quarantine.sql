WITH users AS (
    SELECT * FROM final_users WHERE (length(EmailAddress) > 255) IS NOT TRUE
), cards AS (
    SELECT * FROM final_cards SEMI JOIN users USING (UserID)
), moves AS (
    SELECT * FROM final_transactions
    WHERE (FromCardID IS NULL OR FromCardID IN (SELECT CardID FROM cards))
      AND (ToCardID IS NULL OR ToCardID IN (SELECT CardID FROM cards))
), logs AS (
    SELECT * FROM final_logs
    WHERE (length(LogLevel) > 50) IS NOT TRUE
      AND (RelatedTransactionID IS NULL OR RelatedTransactionID IN (SELECT TransactionID FROM moves))
), busy AS (
    SELECT UserID FROM moves JOIN cards ON CardID = FromCardID
    WHERE TransactionStatus = 'completed' AND TransactionTimestamp >= TIMESTAMP '2024-01-11 12:00:00'
    GROUP BY UserID HAVING sum(TransactionAmount) > 100000 OR count(*) > 50
)
SELECT 'Users' AS object_name, count(*) AS published_rows,
       (SELECT count(*) FROM final_users) - count(*) AS quarantined_rows FROM users
UNION ALL SELECT 'Cards', count(*), (SELECT count(*) FROM final_cards) - count(*) FROM cards
UNION ALL SELECT 'Transactions', count(*), (SELECT count(*) FROM final_transactions) - count(*) FROM moves
UNION ALL SELECT 'Logs', count(*), (SELECT count(*) FROM final_logs) - count(*) FROM logs
UNION ALL SELECT 'vw_FraudulentTransactions', count(*), 0 FROM moves
          WHERE ExceedsTransactionThreshold OR ExceedsCardLimit
UNION ALL SELECT 'vw_VipUsers', count(*), 0 FROM users
          WHERE IsVIP OR TotalBalance > 50000 OR UserID IN (SELECT UserID FROM busy)
UNION ALL SELECT 'vw_BlockedEntities', count(DISTINCT UserID), 0 FROM cards
          WHERE CardStatus IN ('blocked', 'inactive', 'expired')
UNION ALL SELECT 'vw_DailyTransactionSummary', count(DISTINCT TransactionTimestamp::DATE), 0 FROM moves
