WITH RECURSIVE people AS (
    SELECT hr_id, n1_hr_id
    FROM staff_directory
    WHERE hr_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY hr_id)
), walks AS (
    SELECT [hr_id] AS visited, n1_hr_id AS above FROM people
    UNION ALL
    SELECT list_append(visited, hr_id), n1_hr_id
    FROM walks JOIN people ON above = hr_id
    WHERE NOT list_contains(visited, hr_id)
), ends AS (
    FROM walks ANTI JOIN people ON above = hr_id
)
SELECT hr_id,
       CASE WHEN visited IS NULL THEN 'loop' WHEN above IS NULL THEN 'top' ELSE 'missing' END
           AS ending,
       visited[-1] AS last_hr_id,
       (len(visited) - 1)::INTEGER AS depth
FROM people LEFT JOIN ends ON hr_id = visited[1]
