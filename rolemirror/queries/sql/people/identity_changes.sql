-- uses: resolve_identities
SELECT coalesce(earlier.user_id, later.user_id) AS user_id,
       CASE WHEN earlier.user_id IS NULL THEN 'added'
            WHEN later.user_id IS NULL THEN 'removed'
            WHEN earlier.email IS NULL AND later.email IS NOT NULL THEN 'resolved'
            WHEN earlier.email IS NOT NULL AND later.email IS NULL THEN 'lost'
            WHEN earlier.email <> later.email THEN 'email_changed'
       END AS change_type,
       earlier.email AS old_email,
       later.email AS new_email
FROM stored_users AS earlier
FULL JOIN resolve_identities AS later ON earlier.user_id = later.user_id
WHERE change_type IS NOT NULL
