-- uses: cost_centre_dim
WITH listed AS (
    SELECT cost_centre_code AS code, cost_centre
    FROM target_centres
    WHERE code IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY code)
)
SELECT coalesce(centre.cost_centre_code, code) AS cost_centre_code,
       CASE WHEN code IS NULL THEN 'only_source'
            WHEN centre.cost_centre_code IS NULL THEN 'only_target'
            WHEN name IS DISTINCT FROM cost_centre THEN 'name_differs'
       END AS difference,
       name AS source_name,
       cost_centre AS target_name
FROM cost_centre_dim AS centre FULL JOIN listed ON centre.cost_centre_code = code
WHERE difference IS NOT NULL
