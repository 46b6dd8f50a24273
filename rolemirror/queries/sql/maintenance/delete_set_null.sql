-- uses: people_dim
WITH departed AS (SELECT user_id AS gone FROM stored_users ANTI JOIN people_dim USING (user_id))
SELECT cost_centre_code, if(gone IS NULL, user_id, NULL) AS user_id, role,
       gone IS NOT NULL AS vacated
FROM stored_assignments LEFT JOIN departed ON stored_assignments.user_id = gone
