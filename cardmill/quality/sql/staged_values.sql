SELECT 'users' AS table_name, * FROM stg_users UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
UNION ALL
SELECT 'cards', * FROM stg_cards UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
UNION ALL
SELECT 'transactions', *
FROM stg_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
UNION ALL
SELECT 'logs', * FROM stg_logs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
UNION ALL
SELECT 'reports', * FROM stg_reports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
UNION ALL
SELECT 'scheduled_payments', *
FROM stg_scheduled_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_pos)))
