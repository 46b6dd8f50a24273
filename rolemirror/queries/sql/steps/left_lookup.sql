SELECT user_id, cost_centre_code, role, fullname, lastname, firstname, email, hr_id
FROM stored_assignments LEFT JOIN stored_users USING (user_id)
