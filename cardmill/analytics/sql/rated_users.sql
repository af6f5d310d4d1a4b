SELECT UserID, FullName, EmailAddress, PhoneNumber, RegistrationDate, LastActivityDate, IsVIP, TotalBalance,
       coalesce(recent.TotalAmountLast90Days, 0) AS TotalAmountLast90Days,
       coalesce(TxCountLast90Days, 0) AS TransactionCountLast90Days,
       ['Flagged VIP', 'High Balance VIP', 'High Volume VIP', 'High Frequency VIP', 'Regular'][list_position(
           [IsVIP, TotalBalance > 50000, recent.TotalAmountLast90Days > 100000, TxCountLast90Days > 50, true],
           true
       )] AS VipCategory
FROM final_users
LEFT JOIN user_transaction_stats recent USING (UserID)
