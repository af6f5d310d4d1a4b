SELECT table_name, unnest(['decoded', 'required', 'unique_id', 'cleaned']) AS stage,
       unnest([decoded, coalesce(required, decoded), coalesce(unique_id, cleaned), cleaned]) AS row_count,
       unnest([width, width, width, width + added]) AS column_count
FROM (
    SELECT 'users' AS table_name, 8 AS width, 2 AS added, (SELECT count(*) FROM stg_users) AS decoded,
           NULL AS required, NULL AS unique_id, (SELECT count(*) FROM clean_users) AS cleaned
    UNION ALL
    SELECT 'cards', 9, 0, (SELECT count(*) FROM stg_cards), (SELECT count(*) FROM complete_cards),
           (SELECT count(DISTINCT id) FROM complete_cards), (SELECT count(*) FROM clean_cards)
    UNION ALL
    SELECT 'transactions', 7, 3, (SELECT count(*) FROM stg_transactions),
           (SELECT count(*) FROM complete_transactions), NULL, (SELECT count(*) FROM clean_transactions)
    UNION ALL
    SELECT 'logs', 5, 0, (SELECT count(*) FROM stg_logs), NULL, NULL, (SELECT count(*) FROM clean_logs)
    UNION ALL
    SELECT 'reports', 6, 0, (SELECT count(*) FROM stg_reports), NULL, NULL, (SELECT count(*) FROM clean_reports)
    UNION ALL
    SELECT 'scheduled_payments', 6, 0, (SELECT count(*) FROM stg_scheduled_payments),
           (SELECT count(*) FROM complete_scheduled_payments), NULL,
           (SELECT count(*) FROM clean_scheduled_payments)
)
