SELECT week_date, entity,
       count(*) AS line_count,
       count(*) FILTER (received_at > week_date + INTERVAL 48 HOURS) AS late_lines,
       count(*) FILTER (cost_centre_code IS NULL) AS no_code_lines
FROM (SELECT DISTINCT * FROM source_archive)
GROUP BY week_date, entity
