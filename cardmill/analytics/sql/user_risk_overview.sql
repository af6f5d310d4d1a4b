SELECT u.UserID AS user_id,
       (SELECT count(*) FROM final_cards c WHERE c.UserID = u.UserID) AS card_count,
       (SELECT count(*) FROM final_cards c WHERE c.UserID = u.UserID AND CurrentBalance < 0) AS negative_cards,
       VipCategory AS vip_category,
       u.UserID IN (SELECT UserID FROM blocked_entities) AS has_blocked_card,
       (SELECT count(*) FROM fraudulent_transactions WHERE FromUserID = u.UserID) AS flagged_count,
       (SELECT coalesce(sum(TransactionAmount), 0) FROM fraudulent_transactions WHERE FromUserID = u.UserID)
           AS flagged_amount,
       (SELECT max(TransactionTimestamp) FROM fraudulent_transactions WHERE FromUserID = u.UserID)
           AS last_flagged_at
FROM rated_users u
