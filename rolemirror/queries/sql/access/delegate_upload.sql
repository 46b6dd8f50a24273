WITH wanted AS (
    SELECT DISTINCT username, email || '_SP' AS delegate_username
    FROM target_accounts
    WHERE role IN ('Controller', 'CFO') AND username IS NOT NULL AND email IS NOT NULL
      AND user_status IS DISTINCT FROM 'Closed'
)
SELECT *,
       EXISTS (FROM target_accounts AS main WHERE main.username = wanted.delegate_username)
           AS main_exists
FROM wanted ANTI JOIN target_accounts USING (username, delegate_username)
