-- uses: accepted_records
SELECT file_id, record_no, cell[1] AS cost_centre_code, cell[2] AS name, cell[3] AS entity,
       cell[4] AS controllers, cell[5] AS cfos
FROM accepted_records
WHERE kind = 'source'
