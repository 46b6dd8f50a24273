SELECT * FROM target_accounts WHERE user_status IS DISTINCT FROM 'Closed'
