SELECT UserID AS user_id, is_email_valid AS rules_email, IsEmailValid AS warehouse_email,
       is_phone_valid AS rules_phone, IsPhoneValid AS warehouse_phone
FROM candidate_users
JOIN typed_users USING (row_pos)
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY UserID)
    AND NOT (rules_email AND warehouse_email AND rules_phone AND warehouse_phone)
