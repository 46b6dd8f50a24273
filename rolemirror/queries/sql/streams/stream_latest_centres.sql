-- uses: weekly_lines
SELECT cost_centre_code, week_date, name, entity, controllers, cfos
FROM weekly_lines
WHERE week_date IS NOT NULL AND cost_centre_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cost_centre_code ORDER BY week_date DESC, line_no) = 1
