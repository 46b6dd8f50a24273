SELECT username, count(*) AS estimated_rows
FROM target_assignments
WHERE username IS NOT NULL
GROUP BY username
HAVING count(*) * 500 >= (SELECT count(username) FROM target_assignments)
