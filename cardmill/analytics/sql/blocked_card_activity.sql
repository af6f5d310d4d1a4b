SELECT CardID AS card_id, UserID AS user_id, CardStatus AS card_status,
       count(sent) AS sent_count, coalesce(sum(sent), 0) AS sent_amount,
       count(received) AS received_count, coalesce(sum(received), 0) AS received_amount,
       max(TransactionTimestamp) AS last_activity_at
FROM final_cards
JOIN (
    SELECT *, FromCardID AS CardID, TransactionAmount AS sent FROM unique_transactions
    UNION ALL BY NAME
    SELECT *, ToCardID AS CardID, TransactionAmount AS received FROM unique_transactions
) USING (CardID)
WHERE CardStatus IN ('blocked', 'inactive', 'expired') AND TransactionStatus = 'completed'
GROUP BY ALL
