-- uses: pending_assignments
SELECT cost_centre_code, username FROM pending_assignments
