-- uses: resolve_identities assignment_bridge
WITH judged AS (
    SELECT *, (
        SELECT confirmed
        FROM match_reviews
        WHERE user_id = person.user_id AND email = person.email AND confirmed IS NOT NULL
        ORDER BY reviewed_at DESC, review_id DESC
        LIMIT 1
    ) AS latest
    FROM resolve_identities AS person
    WHERE matched_by = 'name'
)
SELECT user_id, fullname, email, if(latest IS NULL, 'undecided', 'rejected') AS verdict,
       count(*) AS assignments
FROM judged JOIN assignment_bridge USING (user_id)
WHERE latest IS NOT TRUE
GROUP BY ALL
