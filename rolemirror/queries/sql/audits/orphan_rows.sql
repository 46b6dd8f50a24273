WITH to_accounts AS (
    SELECT 'assignment_user' AS rule_name, line_no, username AS missing_key FROM target_assignments
    UNION ALL
    SELECT 'account_delegate', line_no, delegate_username FROM target_accounts
    UNION ALL
    SELECT 'profile_supervisor', line_no, primary_supervisor_username FROM target_profiles
)
SELECT *
FROM to_accounts ANTI JOIN target_accounts ON missing_key = username
WHERE missing_key IS NOT NULL
UNION ALL
SELECT 'assignment_centre', line_no, cost_centre_code
FROM target_assignments ANTI JOIN target_centres USING (cost_centre_code)
WHERE cost_centre_code IS NOT NULL
