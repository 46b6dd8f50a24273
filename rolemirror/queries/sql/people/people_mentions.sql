-- uses: weekly_mentions
SELECT line_no, role, list_pos, cost_centre_code, token, user_id, fullname
FROM weekly_mentions
WHERE week_date IS NULL
