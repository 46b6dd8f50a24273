-- The lines of this week's file, with a null week, and of the archived ones, with padded codes.
SELECT * REPLACE (
    if(regexp_full_match(cost_centre_code, '[0-9]{1,9}'),
       lpad(cost_centre_code, 10, '0'), cost_centre_code) AS cost_centre_code)
FROM (FROM source_centres UNION ALL BY NAME SELECT DISTINCT * FROM source_archive)
