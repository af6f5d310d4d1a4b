SELECT * EXCLUDE (row_pos)
FROM candidate_cards
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY CardID)
    AND row_pos = first_value(row_pos) OVER (PARTITION BY CardNumber ORDER BY CardID, row_pos)
