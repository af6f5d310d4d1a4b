SELECT TransactionID, FromCardID, CardNumber AS FromCardNumber, holder.UserID AS FromUserID,
       FullName AS FromUserName, moved.* EXCLUDE (TransactionID, FromCardID, CardLimitCompared)
FROM final_transactions moved
LEFT JOIN (final_cards card LEFT JOIN final_users holder ON holder.UserID = card.UserID) ON CardID = FromCardID
WHERE ExceedsTransactionThreshold OR ExceedsCardLimit
