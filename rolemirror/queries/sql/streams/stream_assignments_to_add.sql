-- uses: archived_mentions
WITH wanted AS (
    SELECT DISTINCT week_date, cost_centre_code,
           email || if(role = 'cfo', '_CFO', '_CONT') AS username
    FROM archived_mentions JOIN stored_users USING (user_id)
    WHERE email IS NOT NULL
)
SELECT * FROM wanted ANTI JOIN target_assignments USING (cost_centre_code, username)
