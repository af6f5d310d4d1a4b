SELECT moved.*, TransactionAmount > 15000 AS ExceedsTransactionThreshold,
       (CreditLimit > 0 AND TransactionAmount > CreditLimit) IS TRUE AS ExceedsCardLimit,
       coalesce(CreditLimit, 0) AS CardLimitCompared
FROM unique_transactions moved
LEFT JOIN final_cards ON CardID = FromCardID
