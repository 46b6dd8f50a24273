SELECT * FROM source_centres ORDER BY line_no LIMIT 5
