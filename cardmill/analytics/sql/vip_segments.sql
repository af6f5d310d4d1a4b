SELECT * FROM rated_users WHERE VipCategory <> 'Regular'
