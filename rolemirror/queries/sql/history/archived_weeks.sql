-- The weeks of the archive in order, each with its neighbours.
SELECT week_date,
       row_number() OVER weeks AS week_no,
       lag(week_date) OVER weeks AS previous_week,
       lead(week_date) OVER weeks AS next_week
FROM (SELECT DISTINCT week_date FROM source_archive)
WINDOW weeks AS (ORDER BY week_date)
