SELECT $lenient(id) AS user_id, TIMESTAMP '2024-04-10 12:00:00' AS assigned_at, 'High balance' AS reason
FROM stg_users
WHERE $number(total_balance) > 500000000
