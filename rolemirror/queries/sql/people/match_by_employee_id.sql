-- uses: unmatched_people
SELECT line_no, employee_id, username, email, role, user_status
FROM target_accounts
WHERE employee_id IN (SELECT code FROM unmatched_people)
