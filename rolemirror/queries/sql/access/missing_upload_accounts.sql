-- uses: pending_assignments
SELECT DISTINCT role, email, username
FROM pending_assignments ANTI JOIN target_accounts USING (username)
