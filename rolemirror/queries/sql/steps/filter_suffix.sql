SELECT * FROM target_accounts WHERE ends_with(username, '_SP')
