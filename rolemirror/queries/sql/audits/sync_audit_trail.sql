-- uses: usable_mentions resolve_identities directory_entries name_hits weekly_lines
WITH origins AS (
    SELECT user_id, 'directory' AS matched_by, line_no AS identity_line_no FROM directory_entries
    UNION ALL
    SELECT user_id, 'name', max(line_no) FROM name_hits GROUP BY user_id
), wanted AS (
    SELECT cost_centre_code, email || if(role = 'cfo', '_CFO', '_CONT') AS username,
           line_no, user_id, matched_by, identity_line_no
    FROM usable_mentions
    JOIN resolve_identities USING (user_id)
    JOIN origins USING (user_id, matched_by)
    QUALIFY row_number() OVER (PARTITION BY cost_centre_code, username ORDER BY line_no, list_pos) = 1
), held AS (
    SELECT cost_centre_code, username, min(line_no) AS line_no FROM target_assignments GROUP BY ALL
), centres AS (
    SELECT cost_centre_code, min(line_no) AS line_no
    FROM weekly_lines
    WHERE week_date IS NULL
    GROUP BY ALL
)
SELECT cost_centre_code, username, if(held.line_no IS NULL, 'add', 'keep') AS action,
       held.line_no AS target_line_no, wanted.line_no AS source_line_no,
       user_id, matched_by, identity_line_no
FROM wanted LEFT JOIN held USING (cost_centre_code, username)
UNION ALL
SELECT cost_centre_code, username, 'delete', held.line_no, centres.line_no, NULL, NULL, NULL
FROM held
ANTI JOIN wanted USING (cost_centre_code, username)
LEFT JOIN centres USING (cost_centre_code)
