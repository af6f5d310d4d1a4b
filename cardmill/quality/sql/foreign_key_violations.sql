SELECT constraint_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'FK_Cards_Users' AS constraint_name, user_id AS missing_key
    FROM clean_cards ANTI JOIN clean_users parent ON parent.id = user_id
    UNION ALL
    SELECT 'FK_Transactions_Cards_From', from_card_id
    FROM clean_transactions ANTI JOIN clean_cards parent ON parent.id = from_card_id
    UNION ALL
    SELECT 'FK_Transactions_Cards_To', to_card_id
    FROM clean_transactions ANTI JOIN clean_cards parent ON parent.id = to_card_id
    UNION ALL
    SELECT 'FK_Logs_Transactions', transaction_id
    FROM clean_logs ANTI JOIN clean_transactions parent ON parent.id = transaction_id
    UNION ALL
    SELECT 'FK_ScheduledPayments_Cards', card_id
    FROM clean_scheduled_payments ANTI JOIN clean_cards parent ON parent.id = card_id
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
