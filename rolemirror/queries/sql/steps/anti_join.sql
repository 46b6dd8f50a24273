-- uses: role_usernames
SELECT DISTINCT email, role, username
FROM role_usernames JOIN stored_users USING (user_id) ANTI JOIN target_accounts USING (username)
WHERE email IS NOT NULL
