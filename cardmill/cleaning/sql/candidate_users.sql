SELECT row_pos, $strict(id) AS UserID, trim(name, ' ') AS FullName,
       trim(left(phone_number, 50), ' ') AS PhoneNumber, lower(trim(email, ' ')) AS EmailAddress,
       $time(created_at) AS RegistrationDate, $time(last_active_at) AS LastActivityDate,
       (lower(trim(left(is_vip, 10), ' ')) IN ('true', '1', 'yes')) IS TRUE AS IsVIP,
       $money(total_balance) AS TotalBalance,
       regexp_full_match(email, '[^ ]+@[^ ]{2,}\.[^ ]{2,}') IS TRUE AS IsEmailValid,
       regexp_matches(PhoneNumber, '[0-9]{6}') IS TRUE AS IsPhoneValid
FROM stg_users
WHERE UserID IS NOT NULL
