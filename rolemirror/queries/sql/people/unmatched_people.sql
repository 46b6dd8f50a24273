-- uses: enrich_from_directory
SELECT user_id AS code, fullname AS user_fullname FROM enrich_from_directory WHERE email IS NULL
