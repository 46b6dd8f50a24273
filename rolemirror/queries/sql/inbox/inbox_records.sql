-- The fields of each record of each delivered file. The header has the number 0.
WITH texts AS (
    SELECT file_id, kind, if(kind = 'centres', '\|', ',') AS separator,
           regexp_replace(file_text, '^\x{FEFF}', '') || chr(10) AS text
    FROM inbox_files
), lines AS (
    SELECT file_id, kind, separator,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])*\n')
            IF NOT regexp_full_match(line, '\r?\n')] AS records
    FROM texts
), records AS (
    SELECT file_id, kind, generate_subscripts(records, 1) - 1 AS record_no,
           unnest(records) || separator[-1] AS record,
           '((?:"[^"]*"|[^"' || separator || '])*)' || separator AS field
    FROM lines
)
SELECT file_id, kind, record_no,
       [nullif(if(value[1] = '"', replace(value[2:-2], '""', '"'), value), '')
        FOR value IN regexp_extract_all(record, field, 1)] AS fields
FROM records
