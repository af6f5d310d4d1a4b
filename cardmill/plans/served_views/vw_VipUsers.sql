SELECT "UserID", "FullName", "EmailAddress", "PhoneNumber", "RegistrationDate", "LastActivityDate", "IsVIP",
       "TotalBalance", "TotalAmountLast90Days", "TransactionCountLast90Days", RTRIM("VipCategory") AS "VipCategory"
FROM (
    SELECT holder.*,
           COALESCE(recent.volume, 0) AS "TotalAmountLast90Days",
           COALESCE(recent.frequency, 0) AS "TransactionCountLast90Days",
           CASE WHEN "IsVIP" = {true} THEN 'Flagged VIP'
                WHEN "TotalBalance" > {policy.vip_balance} THEN 'High Balance VIP'
                WHEN COALESCE(recent.volume, 0) > {policy.vip_volume} THEN 'High Volume VIP'
                WHEN COALESCE(recent.frequency, 0) > {policy.vip_frequency} THEN 'High Frequency VIP'
           END AS "VipCategory"
    FROM {prefix}"Users" holder
    LEFT JOIN (
        SELECT "UserID", SUM(per_card.volume) AS volume, SUM(per_card.frequency) AS frequency
        FROM (
            SELECT "FromCardID", SUM("TransactionAmount") AS volume, SUM(CAST(1 AS BIGINT)) AS frequency
            FROM {prefix}"Transactions"
            WHERE "TransactionStatus" = {completed} AND "TransactionTimestamp" >= {lookback_start}
            GROUP BY "FromCardID"
        ) per_card
        JOIN {prefix}"Cards" ON "CardID" = "FromCardID"
        GROUP BY "UserID"
    ) recent ON recent."UserID" = holder."UserID"
) rated
WHERE "VipCategory" IS NOT NULL
