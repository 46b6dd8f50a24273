SELECT DISTINCT cost_centre_code, username, role FROM target_assignments
