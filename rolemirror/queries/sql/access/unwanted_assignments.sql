-- The target's assignments that are not wanted.
-- uses: wanted_assignments
SELECT * FROM target_assignments ANTI JOIN wanted_assignments USING (cost_centre_code, username)
