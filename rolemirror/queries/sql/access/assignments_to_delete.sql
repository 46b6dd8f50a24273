-- uses: unwanted_assignments
SELECT cost_centre_code, cost_centre, username, role, cost_centre_status,
       cost_centre_code || '_' || username AS cc_username
FROM unwanted_assignments
