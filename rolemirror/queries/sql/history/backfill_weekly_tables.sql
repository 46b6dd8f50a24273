-- uses: archived_weeks weekly_lines weekly_mentions archived_mentions
SELECT week_date,
       (SELECT count(DISTINCT cost_centre_code) FROM weekly_lines
        WHERE week_date = weeks.week_date) AS centres,
       (SELECT count(DISTINCT user_id) FROM archived_mentions
        WHERE week_date = weeks.week_date) AS people,
       (SELECT count(DISTINCT (cost_centre_code, user_id, role)) FROM archived_mentions
        WHERE week_date = weeks.week_date) AS assignments,
       (SELECT count(*) FROM weekly_mentions
        WHERE week_date = weeks.week_date AND user_id IS NULL) AS malformed
FROM archived_weeks AS weeks
