SELECT constraint_name, key_value, count(*) AS row_count
FROM (
    SELECT 'PK_' || upper(table_name[1]) || replace(table_name[2:], '_p', 'P') AS constraint_name,
           $lenient(cell)::VARCHAR AS key_value
    FROM staged_values WHERE column_name = 'id'
    UNION ALL
    SELECT 'UQ_Cards_CardNumber', $strip(card_number) FROM stg_cards
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
