-- uses: archived_mentions
WITH holders AS (
    SELECT cost_centre_code, week_date, string_agg(DISTINCT user_id, ',' ORDER BY user_id) AS cfos
    FROM archived_mentions
    WHERE role = 'cfo'
    GROUP BY cost_centre_code, week_date
)
SELECT cost_centre_code, week_date, lag(week_date) OVER weeks AS previous_week,
       lag(cfos) OVER weeks AS old_cfos, cfos AS new_cfos
FROM holders
WINDOW weeks AS (PARTITION BY cost_centre_code ORDER BY week_date)
QUALIFY old_cfos <> new_cfos
