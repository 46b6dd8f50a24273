-- uses: keep_first directory_entries
SELECT lost.line_no, lost.hr_id, lost.user_id, 'repeated_hr_id' AS reason,
       won.line_no AS winner_line_no, lost.email IS DISTINCT FROM won.email AS email_differs
FROM staff_directory AS lost
JOIN keep_first AS won ON lost.hr_id IS NOT DISTINCT FROM won.hr_id AND won.line_no < lost.line_no
UNION ALL
SELECT line_no, hr_id, user_id, 'no_user_id', NULL, NULL FROM keep_first WHERE user_id IS NULL
UNION ALL
SELECT lost.line_no, lost.hr_id, lost.user_id, 'superseded',
       won.line_no, lost.email IS DISTINCT FROM won.email
FROM keep_first AS lost
JOIN directory_entries AS won ON lost.user_id = won.user_id AND won.line_no > lost.line_no
