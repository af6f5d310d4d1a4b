SELECT holder."UserID", "FullName", "EmailAddress", "PhoneNumber", {blocked_reason} AS "Reason"
FROM {prefix}"Users" holder
JOIN (SELECT DISTINCT "UserID" FROM {prefix}"Cards" WHERE "CardStatus" IN ({blocked_statuses})) out_of_use
  ON out_of_use."UserID" = holder."UserID"
