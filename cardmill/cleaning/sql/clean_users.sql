SELECT * EXCLUDE (row_pos)
FROM typed_users
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id) OR count(id) OVER () = 0
