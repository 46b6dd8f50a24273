-- uses: resolve_identities
SELECT user_id, lower(trim(email, ' ')) AS mailbox, matched_by,
       count(*) OVER (PARTITION BY mailbox) AS people
FROM resolve_identities
WHERE email IS NOT NULL
QUALIFY people > 1
