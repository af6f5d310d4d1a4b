SELECT * EXCLUDE (row_pos)
FROM (SELECT * FROM complete_cards QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id))
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY card_number)
