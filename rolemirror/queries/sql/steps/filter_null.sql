SELECT * FROM target_accounts WHERE employee_id IS NULL
