-- uses: accepted_records
SELECT file_id, record_no, cell[1] AS username, cell[2] AS email, cell[3] AS first_name,
       cell[4] AS last_name, cell[5] AS employee_id, cell[6] AS role, cell[7] AS user_status,
       cell[8] AS delegate_username
FROM accepted_records
WHERE kind = 'accounts'
