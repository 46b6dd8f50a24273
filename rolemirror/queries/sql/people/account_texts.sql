-- The fields of each account in which names are looked for, in lower case.
SELECT DISTINCT line_no, text
FROM (
    SELECT line_no, lower(unnest([email, username, first_name, last_name, employee_id])) AS text
    FROM target_accounts
)
WHERE text IS NOT NULL
