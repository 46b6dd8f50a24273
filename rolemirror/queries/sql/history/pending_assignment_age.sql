-- uses: pending_assignments archived_mentions
SELECT cost_centre_code, user_id, role, username,
       count(DISTINCT week_date) AS weeks_wanted, min(week_date) AS first_week
FROM pending_assignments LEFT JOIN archived_mentions USING (cost_centre_code, user_id, role)
GROUP BY cost_centre_code, user_id, role, username
