-- uses: missing_upload_accounts assignments_to_add
SELECT username, email, role,
       NOT EXISTS (FROM target_accounts WHERE email = missing.email) AS is_new_person,
       (SELECT count(DISTINCT cost_centre_code)
        FROM assignments_to_add
        WHERE username = missing.username) AS waiting_centres
FROM missing_upload_accounts AS missing ANTI JOIN target_profiles USING (email)
