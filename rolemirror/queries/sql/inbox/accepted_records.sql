-- The needed values of each delivered record that fits its file's header.
-- uses: inbox_records inbox_headers
SELECT file_id, kind, record_no, list_select(fields, places) AS cell
FROM inbox_records JOIN (FROM inbox_headers WHERE is_complete) USING (file_id)
WHERE record_no > 0 AND len(fields) = width
