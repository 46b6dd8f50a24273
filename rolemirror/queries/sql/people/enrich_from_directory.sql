-- uses: people_dim directory_entries
SELECT user_id, fullname, lastname, firstname, email, hr_id
FROM people_dim LEFT JOIN directory_entries USING (user_id)
