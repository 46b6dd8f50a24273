-- uses: enrich_from_directory name_hits
WITH last_hits AS (
    SELECT * FROM name_hits QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)
SELECT *, if(email IS NULL, 'none', 'directory') AS matched_by
FROM enrich_from_directory ANTI JOIN last_hits USING (user_id)
UNION ALL
SELECT user_id, fullname, last_name, first_name, hit.email, employee_id,
       if(hit.email IS NULL, 'none', 'name')
FROM enrich_from_directory JOIN last_hits AS hit USING (user_id)
