SELECT 'source_centres' AS extract_name, count(*) AS row_count FROM source_centres
UNION ALL SELECT 'staff_directory', count(*) FROM staff_directory
UNION ALL SELECT 'target_accounts', count(*) FROM target_accounts
UNION ALL SELECT 'target_centres', count(*) FROM target_centres
UNION ALL SELECT 'target_assignments', count(*) FROM target_assignments
UNION ALL SELECT 'target_profiles', count(*) FROM target_profiles
