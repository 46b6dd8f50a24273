-- uses: inbox_records inbox_headers
WITH counts AS (
    SELECT file_id, is_complete,
           count(*) FILTER (is_complete AND record_no > 0 AND len(fields) = width) AS good,
           count(*) FILTER (is_complete AND len(fields) <> width) AS bad
    FROM inbox_records JOIN inbox_headers USING (file_id)
    GROUP BY file_id, is_complete
)
SELECT file_id, kind,
       CASE WHEN kind NOT IN ('source', 'directory', 'centres', 'accounts') THEN 'unknown_kind'
            WHEN good IS NULL THEN 'empty'
            WHEN NOT is_complete THEN 'missing_columns'
            WHEN bad > 0 THEN 'bad_records'
            ELSE 'ok'
       END AS status,
       coalesce(good, 0) AS accepted,
       coalesce(bad, 0) AS rejected
FROM inbox_files LEFT JOIN counts USING (file_id)
