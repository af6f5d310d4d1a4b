SELECT row_pos, $lenient(id) AS id, $strip(name) AS name, $strip(s.phone_number) AS phone_number,
       $strip(s.email) AS email, $time(created_at) AS created_at, $time(last_active_at) AS last_active_at,
       coalesce(lower($strip(is_vip)) IN ('true', '1', 'yes'), false) AS is_vip,
       $money(total_balance) AS total_balance,
       regexp_full_match($strip(s.email), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') IS TRUE
           AS is_email_valid,
       (regexp_full_match(s.phone_number, '[\p{Nd}\t-\r\x{85}\pZ+()-]+')
           AND regexp_matches(s.phone_number, '\p{Nd}{6}')) IS TRUE AS is_phone_valid
FROM stg_users s
