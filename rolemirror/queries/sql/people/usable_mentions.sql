-- This week's mentions that have both a cost centre and a user id.
-- uses: people_mentions
SELECT * FROM people_mentions WHERE cost_centre_code IS NOT NULL AND user_id IS NOT NULL
