SELECT * EXCLUDE (row_pos)
FROM candidate_users
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY UserID)
