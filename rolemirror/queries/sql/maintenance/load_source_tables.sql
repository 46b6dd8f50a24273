-- uses: cost_centre_dim people_dim assignment_bridge
SELECT 'cost_centres' AS table_name, * FROM cost_centre_dim
UNION ALL BY NAME
SELECT 'users' AS table_name, *, NULL::VARCHAR AS email FROM people_dim
UNION ALL BY NAME
SELECT 'cc_users' AS table_name, * FROM assignment_bridge
