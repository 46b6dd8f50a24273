-- The one directory row that counts for each user id.
-- uses: keep_first
SELECT *
FROM keep_first
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
