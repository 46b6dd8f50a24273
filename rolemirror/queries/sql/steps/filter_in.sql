SELECT * FROM target_accounts WHERE role IN ('Controller', 'CFO')
