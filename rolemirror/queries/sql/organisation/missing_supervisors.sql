WITH named AS (
    SELECT unnest([n1_hr_id, n2_hr_id, n3_hr_id]) AS supervisor_hr_id, unnest([1, 2, 3]) AS level
    FROM staff_directory
)
SELECT supervisor_hr_id,
       count(*) FILTER (level = 1) AS n1_rows,
       count(*) FILTER (level = 2) AS n2_rows,
       count(*) FILTER (level = 3) AS n3_rows
FROM named ANTI JOIN staff_directory ON supervisor_hr_id = hr_id
WHERE supervisor_hr_id IS NOT NULL
GROUP BY supervisor_hr_id
