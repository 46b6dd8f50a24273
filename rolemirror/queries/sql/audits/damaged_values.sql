WITH cells AS (
    SELECT 'source_centres' AS extract_name, line_no, column_name, value
    FROM source_centres UNPIVOT (value FOR column_name IN (cost_centre_code, controllers, cfos))
    UNION ALL
    SELECT 'staff_directory', line_no, column_name, value
    FROM staff_directory UNPIVOT (value FOR column_name IN (hr_id, user_id, email))
    UNION ALL
    SELECT 'target_accounts', line_no, column_name, value
    FROM target_accounts
    UNPIVOT (value FOR column_name IN (username, email, first_name, last_name, employee_id))
    UNION ALL
    SELECT 'target_centres', line_no, 'cost_centre_code', cost_centre_code FROM target_centres
    UNION ALL
    SELECT 'target_assignments', line_no, column_name, value
    FROM target_assignments UNPIVOT (value FOR column_name IN (cost_centre_code, username))
    UNION ALL
    SELECT 'target_profiles', line_no, column_name, value
    FROM target_profiles UNPIVOT (value FOR column_name IN (username, email))
), as_bytes AS (
    -- The characters of windows-1252 from byte 0x80 on; a repeated euro sign fills each gap.
    SELECT *, [
        coalesce(127 + nullif(strpos('€€‚ƒ„…†‡ˆ‰Š‹Œ€Ž€€‘’“”•–—˜™š›œ€žŸ', sign), 0),
                 least(unicode(sign), 255))
        FOR sign IN regexp_extract_all(value, '(?s).')
    ] AS bytes
    FROM cells
    WHERE value <> ''
), decoded AS (
    SELECT *, coalesce(
        try(decode(unhex(array_to_string([printf('%02x', byte) FOR byte IN bytes], '')))), value
    ) AS decoded
    FROM as_bytes
), cleaned AS (
    SELECT *,
           regexp_replace(
               decoded,
               '[\x00-\x08\x0E-\x1F\x7F-\x9F\xAD\x{200B}-\x{200F}\x{202A}-\x{202E}\x{2060}\x{FEFF}]',
               '', 'g') AS visible,
           regexp_replace(
               visible,
               replace('\A_+|_+\z', '_', '[\t-\r \xA0\x{2000}-\x{200A}\x{202F}\x{3000}]'),
               '', 'g') AS stripped
    FROM decoded
)
SELECT extract_name, line_no, column_name, value,
       CASE WHEN contains(decoded, chr(65533)) THEN 'lost_character'
            WHEN decoded <> value THEN 'double_encoded'
            WHEN visible <> decoded THEN 'invisible_character'
            WHEN stripped <> visible THEN 'outer_space' END AS damage,
       if(damage = 'lost_character', NULL, stripped) AS repaired
FROM cleaned
WHERE damage IS NOT NULL
