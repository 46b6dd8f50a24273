-- The wanted assignments that the target lacks.
-- uses: wanted_assignments
SELECT * FROM wanted_assignments ANTI JOIN target_assignments USING (cost_centre_code, username)
