-- uses: usable_mentions
SELECT * FROM stored_assignments
UNION ALL
SELECT cost_centre_code, user_id, role FROM usable_mentions
