-- uses: missing_upload_accounts
SELECT profile.* REPLACE (
    missing.username AS username,
    display_name || ' (' || label || ')' AS display_name,
    label AS role)
FROM target_profiles AS profile
JOIN (
    SELECT *, if(role = 'cfo', 'CFO', 'Controller') AS label FROM missing_upload_accounts
) AS missing ON profile.email = missing.email
