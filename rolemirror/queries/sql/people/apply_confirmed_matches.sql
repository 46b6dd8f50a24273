-- uses: resolve_identities
WITH standing AS (
    SELECT *
    FROM match_reviews
    WHERE user_id IS NOT NULL AND username IS NOT NULL AND confirmed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, username ORDER BY reviewed_at DESC, review_id DESC) = 1
), chosen AS (
    SELECT *
    FROM standing
    WHERE confirmed AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT person.user_id,
       coalesce(chosen.email, person.email) AS email,
       if(review_id IS NULL, matched_by, 'review') AS matched_by,
       review_id
FROM resolve_identities AS person
LEFT JOIN chosen ON person.user_id = chosen.user_id AND matched_by <> 'directory'
