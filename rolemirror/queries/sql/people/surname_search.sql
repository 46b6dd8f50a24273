-- uses: still_unmatched account_texts
WITH people AS (
    SELECT user_id,
           regexp_extract(regexp_replace(fullname, '-ext$', ''), '([^ ]*) *$', 1) AS surname
    FROM still_unmatched
    WHERE length(surname) >= 4
)
SELECT DISTINCT user_id, surname, line_no, username, role, user_status
FROM people
JOIN account_texts ON contains(text, lower(surname))
JOIN target_accounts USING (line_no)
