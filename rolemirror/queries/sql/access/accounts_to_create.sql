-- uses: required_accounts
SELECT * FROM required_accounts ANTI JOIN target_accounts USING (username)
