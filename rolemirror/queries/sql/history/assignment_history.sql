-- uses: archived_weeks archived_mentions
WITH held AS (
    SELECT DISTINCT cost_centre_code, user_id, role, week_date, next_week,
           week_no - dense_rank() OVER (
               PARTITION BY cost_centre_code, user_id, role ORDER BY week_no) AS run
    FROM archived_mentions JOIN archived_weeks USING (week_date)
)
SELECT cost_centre_code, user_id, role, min(week_date) AS valid_from,
       if(count(next_week) = count(*), max(next_week), NULL) AS valid_to, count(*) AS weeks
FROM held
GROUP BY cost_centre_code, user_id, role, run
