SELECT * EXCLUDE (row_pos), count(*) OVER (PARTITION BY CardID) AS versions
FROM candidate_cards
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY CardID)
