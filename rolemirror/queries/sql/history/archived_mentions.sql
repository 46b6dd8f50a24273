-- The archived mentions that have both a cost centre and a user id.
-- uses: weekly_mentions
SELECT *
FROM weekly_mentions
WHERE week_date IS NOT NULL AND cost_centre_code IS NOT NULL AND user_id IS NOT NULL
