-- uses: resolve_identities
SELECT user_id, fullname, lastname, firstname, hr_id FROM resolve_identities WHERE email IS NULL
