WITH RECURSIVE users AS (
    SELECT username, primary_supervisor_username AS supervisor,
           user_status IS NOT DISTINCT FROM 'Closed' AS is_closed
    FROM target_profiles
    WHERE username IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY username)
), walks AS (
    SELECT [username] AS visited, supervisor AS above, true AS goes_on FROM users WHERE is_closed
    UNION ALL
    SELECT list_append(visited, username), supervisor, is_closed
    FROM walks JOIN users ON above = username
    WHERE goes_on AND NOT list_contains(visited, username)
)
SELECT username,
       visited[-1] AS replacement,
       (len(visited) - 1)::INTEGER AS hops,
       (SELECT count(DISTINCT cost_centre_code) FROM target_assignments
        WHERE username = users.username) AS centres
FROM users LEFT JOIN (FROM walks WHERE NOT goes_on) ON username = visited[1]
WHERE is_closed
