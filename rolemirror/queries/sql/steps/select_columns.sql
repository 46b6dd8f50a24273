SELECT user_id, lastname, firstname, email, hr_id FROM staff_directory
