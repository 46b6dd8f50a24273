SELECT *, 'A' AS modification_type, 'Email' AS broadcast, 'Email' AS notification,
       'Both' AS login_type, 'Associate' AS cost_centre_access, 'ALL' AS business_unit_access,
       'ALL' AS site_access
FROM target_profiles
