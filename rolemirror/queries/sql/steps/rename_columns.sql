SELECT * RENAME (
    user_title AS title, role AS role_name, primary_bu_code AS primary_business_unit,
    signature_authority AS sa_eur)
FROM target_profiles
