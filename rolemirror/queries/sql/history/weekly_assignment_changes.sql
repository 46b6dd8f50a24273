-- uses: archived_weeks archived_mentions
WITH held AS (
    SELECT week_date, cost_centre_code, user_id, role
    FROM archived_mentions JOIN archived_weeks USING (week_date)
    WHERE previous_week IS NOT NULL
), held_before AS (
    SELECT next_week, cost_centre_code, user_id, role
    FROM archived_mentions JOIN archived_weeks USING (week_date)
    WHERE next_week IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM held EXCEPT FROM held_before)
UNION ALL
SELECT *, 'removed' FROM (FROM held_before EXCEPT FROM held)
