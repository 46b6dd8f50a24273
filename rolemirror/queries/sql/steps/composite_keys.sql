SELECT *, cost_centre_code || '_' || username AS cc_username FROM target_assignments
