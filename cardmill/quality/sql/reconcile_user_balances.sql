SELECT UserID AS user_id, TotalBalance AS stated_balance, count(CardID) AS card_count,
       coalesce(sum(CurrentBalance), 0) AS card_balance
FROM final_users
LEFT JOIN final_cards USING (UserID)
GROUP BY ALL
HAVING abs(stated_balance - card_balance) > 0.005
