SELECT table_name, column_name, if(width IS NULL, 'not_null', 'max_length') AS rule_name,
       count(row_pos) FILTER (if(width IS NULL, cell IS NULL, length(cell) > width)) AS row_count
FROM (
    VALUES ('users', 'id', NULL), ('users', 'is_vip', NULL), ('users', 'total_balance', NULL),
           ('cards', 'id', NULL), ('cards', 'balance', NULL), ('cards', 'limit_amount', NULL),
           ('transactions', 'id', NULL), ('transactions', 'amount', NULL), ('logs', 'id', NULL),
           ('users', 'email', 255), ('users', 'phone_number', 50), ('cards', 'card_number', 50),
           ('cards', 'status', 50), ('transactions', 'status', 50), ('logs', 'log_level', 50)
) rules (table_name, column_name, width)
LEFT JOIN staged_values USING (table_name, column_name)
GROUP BY ALL
