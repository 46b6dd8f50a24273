-- uses: role_usernames
SELECT 'stored' AS only_in, cost_centre_code, username
FROM role_usernames ANTI JOIN target_assignments USING (cost_centre_code, username)
WHERE username IS NOT NULL
UNION ALL
SELECT 'target', cost_centre_code, username
FROM target_assignments ANTI JOIN role_usernames USING (cost_centre_code, username)
