-- uses: clone_profiles
SELECT username, line_no AS profile_line_no, email, role AS role_name, display_name,
       signature_authority
FROM clone_profiles
WHERE user_status IS DISTINCT FROM 'Closed'
QUALIFY line_no = min(line_no) OVER (PARTITION BY username)
