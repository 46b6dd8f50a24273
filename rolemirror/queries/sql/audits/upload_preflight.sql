-- uses: assignments_to_add account_upload
WITH usernames AS (
    SELECT username FROM target_accounts UNION SELECT username FROM account_upload
), checked AS (
    SELECT DISTINCT *,
           NOT EXISTS (FROM target_centres WHERE cost_centre_code = pair.cost_centre_code)
               AS centre_missing,
           NOT EXISTS (FROM usernames WHERE username = pair.username) AS account_missing
    FROM assignments_to_add AS pair
)
SELECT * FROM checked WHERE centre_missing OR account_missing
