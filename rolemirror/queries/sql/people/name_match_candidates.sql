-- uses: name_hits
SELECT user_id, name_pattern, employee_id, email, username, first_name, last_name FROM name_hits
