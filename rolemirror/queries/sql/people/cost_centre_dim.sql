-- uses: pad_numeric_codes
SELECT cost_centre_code, name
FROM pad_numeric_codes
WHERE cost_centre_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cost_centre_code ORDER BY line_no) = 1
