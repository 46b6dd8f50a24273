-- uses: usable_mentions
SELECT DISTINCT cost_centre_code, user_id, role FROM usable_mentions
