SELECT line_no, cost_centre_code, cost_centre, username, role
FROM target_assignments
WHERE username IN (
    SELECT username
    FROM target_accounts
    GROUP BY username HAVING count(*) = count(*) FILTER (user_status = 'Closed')
)
