-- uses: unwanted_assignments unresolved_assignments
SELECT line_no, cost_centre_code, username, role,
       CASE WHEN role IS NULL OR role NOT IN ('Controller', 'CFO') THEN 'unmanaged_role'
            WHEN EXISTS (
                FROM unresolved_assignments AS post
                WHERE post.cost_centre_code = held.cost_centre_code AND post.role = lower(held.role)
            ) THEN 'hold_unresolved'
            ELSE 'delete'
       END AS decision
FROM unwanted_assignments AS held
