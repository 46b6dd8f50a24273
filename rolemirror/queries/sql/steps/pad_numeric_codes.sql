SELECT * REPLACE (
    if(regexp_full_match(cost_centre_code, '[0-9]{1,9}'),
       lpad(cost_centre_code, 10, '0'), cost_centre_code) AS cost_centre_code)
FROM source_centres
