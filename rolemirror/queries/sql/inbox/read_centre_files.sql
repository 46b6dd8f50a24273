-- uses: accepted_records
SELECT file_id, record_no, cell[1] AS cost_centre, cell[2] AS cost_centre_code,
       cell[3] AS cost_centre_owner, cell[4] AS cost_centre_owner_email, cell[5] AS currency,
       cell[6] AS company_code, cell[7] AS cost_centre_status
FROM accepted_records
WHERE kind = 'centres'
