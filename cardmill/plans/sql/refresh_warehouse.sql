SELECT *, max(violations) OVER () = 0 AS published
FROM (
    SELECT unnest(['PK_Users', 'WIDTH_Users_EmailAddress']) AS check_name, count(*) AS checked_rows,
           unnest([count(*) - count(DISTINCT UserID), count(*) FILTER (length(EmailAddress) > 255)]) AS violations
    FROM final_users
    UNION ALL
    SELECT unnest(['PK_Cards', 'UQ_Cards_CardNumber', 'FK_Cards_Users']), count(*),
           unnest([count(*) - count(DISTINCT CardID), count(*) - count(DISTINCT CardNumber),
                   count(UserID) FILTER (UserID NOT IN (SELECT UserID FROM final_users))])
    FROM final_cards
    UNION ALL
    SELECT unnest(['PK_Transactions', 'FK_Transactions_Cards_From', 'FK_Transactions_Cards_To']), count(*),
           unnest([count(*) - count(DISTINCT TransactionID),
                   count(FromCardID) FILTER (FromCardID NOT IN (SELECT CardID FROM final_cards)),
                   count(ToCardID) FILTER (ToCardID NOT IN (SELECT CardID FROM final_cards))])
    FROM unique_transactions
    UNION ALL
    SELECT unnest(['PK_Logs', 'WIDTH_Logs_LogLevel', 'FK_Logs_Transactions']), count(*),
           unnest([count(*) - count(DISTINCT LogEntryID), count(*) FILTER (length(LogLevel) > 50),
                   count(RelatedTransactionID)
                       FILTER (RelatedTransactionID NOT IN (SELECT TransactionID FROM unique_transactions))])
    FROM final_logs
)
