SELECT *
FROM (
    SELECT 'users' AS table_name, row_pos,
           CASE WHEN UserID IS NULL THEN 'bad_id'
                WHEN row_pos > min(row_pos) OVER (PARTITION BY UserID) THEN 'repeated_id' END AS reason
    FROM stg_users LEFT JOIN candidate_users USING (row_pos)
    UNION ALL
    SELECT 'cards', row_pos,
           CASE WHEN $strict(id) IS NULL THEN 'bad_id' WHEN $strict(user_id) IS NULL THEN 'bad_user_id'
                WHEN card_number IS NULL THEN 'no_card_number'
                WHEN row_pos > min(row_pos) OVER (PARTITION BY CardID) THEN 'repeated_id'
                WHEN rank() OVER (PARTITION BY CardNumber ORDER BY CardID, row_pos) > 1
                THEN 'repeated_card_number' END
    FROM stg_cards LEFT JOIN candidate_cards USING (row_pos)
    UNION ALL
    SELECT 'transactions', row_pos,
           CASE WHEN $strict(id) IS NULL THEN 'bad_id' WHEN $number(amount) IS NULL THEN 'bad_amount'
                WHEN $time(created_at) IS NULL THEN 'bad_created_at'
                WHEN row_pos > min(row_pos) OVER (PARTITION BY TransactionID) THEN 'repeated_id' END
    FROM stg_transactions LEFT JOIN candidate_transactions USING (row_pos)
    UNION ALL
    SELECT 'logs', row_pos,
           CASE WHEN LogEntryID IS NULL THEN 'bad_id'
                WHEN row_pos > min(row_pos) OVER (PARTITION BY LogEntryID) THEN 'repeated_id' END
    FROM stg_logs LEFT JOIN candidate_logs USING (row_pos)
)
WHERE reason IS NOT NULL
