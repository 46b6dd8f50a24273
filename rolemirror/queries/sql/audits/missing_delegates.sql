SELECT line_no, username, email, role, user_status
FROM target_accounts
WHERE role IN ('Controller', 'CFO') AND delegate_username IS NULL
