-- uses: assignment_bridge apply_name_matches
SELECT * FROM assignment_bridge JOIN apply_name_matches USING (user_id) WHERE email IS NOT NULL
