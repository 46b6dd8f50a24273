-- uses: left_lookup
SELECT cost_centre_code, user_id, role,
       email || CASE role WHEN 'controller' THEN '_CONT' WHEN 'cfo' THEN '_CFO' ELSE '_' || role END
           AS username
FROM left_lookup
