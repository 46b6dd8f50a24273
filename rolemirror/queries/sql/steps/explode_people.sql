-- uses: people_mentions
SELECT line_no, list_pos, token, user_id, fullname FROM people_mentions WHERE role = 'controller'
