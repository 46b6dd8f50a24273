-- uses: wanted_assignments
WITH held AS (
    SELECT DISTINCT cost_centre_code, username
    FROM target_assignments
    WHERE role IN ('Controller', 'CFO') AND cost_centre_code || username IS NOT NULL
), centres AS (
    FROM target_centres QUALIFY line_no = min(line_no) OVER (PARTITION BY cost_centre_code)
), wanted AS (
    SELECT DISTINCT cost_centre_code, username, true AS is_wanted FROM wanted_assignments
)
SELECT company_code, count(*) AS held, count(*) - count(is_wanted) AS unwanted,
       unwanted / count(*) AS unwanted_share
FROM held
LEFT JOIN wanted USING (cost_centre_code, username)
LEFT JOIN centres USING (cost_centre_code)
GROUP BY company_code
