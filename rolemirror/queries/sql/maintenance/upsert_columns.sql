WITH incoming AS (
    SELECT user_id, lastname, firstname, email, hr_id,
           first_value(lastname || ' ' || firstname) OVER (PARTITION BY user_id ORDER BY line_no)
               AS fullname
    FROM staff_directory
    WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)
SELECT *, 'kept' AS outcome FROM stored_users ANTI JOIN incoming USING (user_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM incoming ANTI JOIN stored_users USING (user_id)
UNION ALL BY NAME
SELECT incoming.* REPLACE (stored_users.fullname AS fullname), 'updated' AS outcome
FROM incoming JOIN stored_users ON incoming.user_id = stored_users.user_id
