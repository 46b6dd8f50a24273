-- uses: required_accounts
SELECT line_no, username, email, role
FROM target_accounts ANTI JOIN required_accounts USING (username)
WHERE role IN ('Controller', 'CFO') AND user_status IS DISTINCT FROM 'Closed'
  AND username IS NOT NULL
