-- uses: unwanted_assignments assignments_to_add
WITH normalised AS (
    SELECT *,
           lower(trim(username, ' ')) AS account,
           lower(trim(cost_centre_code, ' ')) AS bare,
           if(regexp_full_match(bare, '[0-9]{1,9}'), lpad(bare, 10, '0'), bare) AS code
    FROM (
        SELECT line_no, cost_centre_code, username FROM unwanted_assignments
        UNION
        SELECT NULL, * FROM assignments_to_add
    )
)
SELECT held.line_no, held.cost_centre_code AS target_code, held.username AS target_username,
       wanted.cost_centre_code AS wanted_code, wanted.username AS wanted_username
FROM normalised AS held JOIN normalised AS wanted USING (code, account)
WHERE held.line_no IS NOT NULL AND wanted.line_no IS NULL
