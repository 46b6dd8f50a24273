-- uses: people_dim
SELECT line_no, user_id, lastname, firstname, email, hr_id
FROM staff_directory SEMI JOIN people_dim USING (user_id)
