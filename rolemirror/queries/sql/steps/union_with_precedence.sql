-- uses: keep_last
SELECT *
FROM keep_last
WHERE role = 'cfo' OR user_id NOT IN (SELECT user_id FROM keep_last WHERE role = 'cfo')
