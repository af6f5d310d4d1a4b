SELECT row_pos, $strict(id) AS CardID, $strict(user_id) AS UserID,
       trim(left(card_number, 50), ' ') AS CardNumber, $money(balance) AS CurrentBalance,
       $time(created_at) AS IssueDate, trim(card_type, ' ') AS CardType, $money(limit_amount) AS CreditLimit,
       lower(trim(left(status, 50), ' ')) AS CardStatus
FROM stg_cards
WHERE CardID IS NOT NULL AND UserID IS NOT NULL AND card_number IS NOT NULL
