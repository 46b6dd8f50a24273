-- uses: wanted_assignments
SELECT cost_centre_code, username,
       if(count(line_no) = 0, 'added', 'kept') AS origin,
       greatest(count(line_no), 1) AS row_count
FROM (SELECT DISTINCT cost_centre_code, username FROM wanted_assignments)
LEFT JOIN target_assignments USING (cost_centre_code, username)
GROUP BY cost_centre_code, username
