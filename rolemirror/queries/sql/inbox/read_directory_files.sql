-- uses: accepted_records
SELECT file_id, record_no, cell[1] AS hr_id, cell[2] AS lastname, cell[3] AS firstname,
       cell[4] AS user_id, cell[5] AS email
FROM accepted_records
WHERE kind = 'directory'
