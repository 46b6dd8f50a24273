-- uses: archived_mentions directory_entries
SELECT user_id, email, email IS NULL AS needs_matching
FROM (SELECT user_id FROM archived_mentions EXCEPT SELECT user_id FROM stored_users)
LEFT JOIN directory_entries USING (user_id)
