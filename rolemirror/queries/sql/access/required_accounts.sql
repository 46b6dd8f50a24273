-- uses: wanted_assignments
SELECT DISTINCT email, role, username FROM wanted_assignments
