-- The stored users whom the weekly file still names.
-- uses: people_dim
SELECT * FROM stored_users SEMI JOIN people_dim USING (user_id)
