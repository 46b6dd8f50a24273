-- uses: missing_upload_accounts
SELECT DISTINCT email FROM missing_upload_accounts SEMI JOIN target_accounts USING (email)
