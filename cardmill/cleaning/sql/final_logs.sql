SELECT * EXCLUDE (row_pos)
FROM candidate_logs
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY LogEntryID)
