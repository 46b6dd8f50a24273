SELECT line_no, user_id, lastname, firstname, email, hr_id
FROM staff_directory
QUALIFY row_number() OVER (PARTITION BY hr_id ORDER BY line_no) = 1
