-- uses: name_match_candidates
SELECT user_id, name_pattern, email, username
FROM name_match_candidates
WHERE username IS NULL OR NOT ends_with(username, '_SP')
