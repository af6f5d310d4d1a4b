SELECT UserID, FullName, EmailAddress, PhoneNumber, 'User has blocked/inactive/expired cards' AS Reason
FROM final_users
WHERE UserID IN (SELECT UserID FROM final_cards WHERE CardStatus IN ('blocked', 'inactive', 'expired'))
