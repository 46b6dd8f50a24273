SELECT * FROM target_accounts WHERE role = 'Controller'
