-- uses: pad_numeric_codes
SELECT 'source_code' AS rule_name, cost_centre_code AS key_1, NULL AS key_2, NULL AS key_3,
       count(*) AS row_count
FROM pad_numeric_codes
GROUP BY cost_centre_code HAVING count(*) > 1 OR cost_centre_code IS NULL
UNION ALL
SELECT 'account_username', username, NULL, NULL, count(*)
FROM target_accounts
GROUP BY username HAVING count(*) > 1 OR username IS NULL
UNION ALL
SELECT 'directory_hr_id', hr_id, NULL, NULL, count(*)
FROM staff_directory
GROUP BY hr_id HAVING count(hr_id) > 1
UNION ALL
SELECT 'assignment_link', cost_centre_code, username, role, count(*)
FROM target_assignments
GROUP BY cost_centre_code, username, role HAVING count(cost_centre_code || username || role) > 1
