SELECT line_no, user_id, lastname || ' ' || firstname AS fullname FROM staff_directory
