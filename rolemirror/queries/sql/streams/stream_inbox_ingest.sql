-- uses: read_source_files
WITH entries AS (
    SELECT file_id, cost_centre_code AS code, 'controller' AS role,
           unnest(string_split(controllers, ',')) AS entry
    FROM read_source_files
    UNION ALL
    SELECT file_id, cost_centre_code, 'cfo', unnest(string_split(cfos, ',')) FROM read_source_files
)
SELECT if(regexp_full_match(code, '[0-9]{1,9}'), lpad(code, 10, '0'), code) AS cost_centre_code,
       regexp_extract(entry, '^[^()]*\(([^)]+)\)', 1) AS user_id,
       role,
       min(file_id) AS first_file_id,
       count(DISTINCT file_id) AS files
FROM entries
WHERE code IS NOT NULL AND user_id <> ''
GROUP BY ALL
