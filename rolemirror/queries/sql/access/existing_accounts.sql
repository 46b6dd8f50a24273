-- uses: required_accounts
SELECT line_no, username, email, role, user_status
FROM target_accounts SEMI JOIN required_accounts USING (username)
