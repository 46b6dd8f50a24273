-- uses: clone_profiles
SELECT 'A' AS modification_type, username, first_name, last_name, display_name, email, employee_id,
       user_title AS title, role AS role_name, primary_bu_code AS primary_business_unit,
       primary_supervisor_username, time_zone, currency,
       'Email' AS broadcast, 'Email' AS notification, 'Both' AS login_type,
       'Associate' AS cost_centre_access, 'ALL' AS business_unit_access, 'ALL' AS site_access,
       signature_authority AS sa_eur
FROM clone_profiles
