WITH suffixes(label, suffix) AS (VALUES ('Controller', '_CONT'), ('CFO', '_CFO')),
live AS (SELECT * FROM target_accounts WHERE user_status IS DISTINCT FROM 'Closed')
SELECT 'wrong_username' AS rule_name, line_no, username, email, role
FROM live JOIN suffixes ON role = label
WHERE (username = email || suffix) IS NOT TRUE
UNION ALL
SELECT 'wrong_role', line_no, username, email, role
FROM live JOIN suffixes ON ends_with(username, suffix)
WHERE role IS DISTINCT FROM label
UNION ALL
SELECT 'no_main_account', line_no, username, email, role
FROM live JOIN suffixes ON role = label
WHERE NOT EXISTS (SELECT 1 FROM live AS main WHERE main.username = live.email || '_SP')
UNION ALL
SELECT 'wrong_display_name', line_no, username, email, role
FROM target_profiles JOIN suffixes ON role = label
WHERE user_status IS DISTINCT FROM 'Closed'
  AND contains(display_name, '(' || role || ')') IS NOT TRUE
