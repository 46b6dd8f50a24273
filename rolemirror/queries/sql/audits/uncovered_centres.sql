-- uses: cost_centre_dim resolved_assignments unresolved_assignments
WITH posts AS (
    SELECT cost_centre_code, unnest(['controller', 'cfo']) AS role,
           unnest(['Controller', 'CFO']) AS label
    FROM cost_centre_dim
)
SELECT cost_centre_code, role,
       (SELECT count(*)
        FROM unresolved_assignments
        WHERE cost_centre_code = posts.cost_centre_code AND role = posts.role) AS named_people,
       (SELECT count(DISTINCT username)
        FROM target_assignments
        WHERE cost_centre_code = posts.cost_centre_code AND role = posts.label) AS current_holders
FROM posts ANTI JOIN resolved_assignments USING (cost_centre_code, role)
