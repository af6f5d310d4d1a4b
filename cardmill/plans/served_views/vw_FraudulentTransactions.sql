SELECT moved."TransactionID", moved."FromCardID", sender."CardNumber" AS "FromCardNumber",
       holder."UserID" AS "FromUserID", holder."FullName" AS "FromUserName", moved."ToCardID",
       moved."TransactionAmount", moved."TransactionStatus", moved."TransactionTimestamp", moved."TransactionType",
       moved."ExceedsTransactionThreshold", moved."ExceedsCardLimit"
FROM {prefix}"Transactions" moved
LEFT JOIN {prefix}"Cards" sender ON sender."CardID" = moved."FromCardID"
LEFT JOIN {prefix}"Users" holder ON holder."UserID" = sender."UserID"
WHERE moved."ExceedsTransactionThreshold" = {true} OR moved."ExceedsCardLimit" = {true}
