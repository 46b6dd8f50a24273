-- Each delivered file's number of columns, and the places of those that its kind needs.
-- uses: inbox_records
SELECT file_id, len(fields) AS width,
       CASE kind
           WHEN 'source' THEN [
               list_position(fields, name)
               FOR name IN ['Cost center', 'Désignation CC', 'Entity', 'Controller Name',
                            'CFO Name']]
           WHEN 'directory' THEN [
               if(place <= len(fields), place, NULL) FOR place IN [1, 4, 5, 12, 13]]
           WHEN 'centres' THEN [
               list_position(fields, name)
               FOR name IN ['Cost Centre', 'Cost Centre Code', 'Cost Centre Owner',
                            'Cost Centre Owner Email', 'CC Currency', 'Company Code',
                            'Cost Centre Status']]
           WHEN 'accounts' THEN [
               list_position([replace(lower(field), ' ', '_') FOR field IN fields], name)
               FOR name IN ['username', 'email', 'first_name', 'last_name', 'employee_id', 'role',
                            'user_status', 'delegate_username']]
       END AS places,
       list_count(places) = len(places) AS is_complete
FROM inbox_records
WHERE record_no = 0
