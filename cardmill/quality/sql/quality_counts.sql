SELECT 'users' AS table_name, unnest(['is_email_valid', 'is_phone_valid']) AS metric,
       unnest([count(*) FILTER (is_email_valid), count(*) FILTER (is_phone_valid)]) AS true_rows,
       count(*) AS total_rows
FROM typed_users
UNION ALL
SELECT 'transactions', unnest(['exceeds_transaction_threshold', 'exceeds_card_limit']),
       unnest([count(*) FILTER (exceeds_transaction_threshold), count(*) FILTER (exceeds_card_limit)]),
       count(*)
FROM complete_transactions
