SELECT *
FROM target_accounts
WHERE list_bool_or([
    regexp_matches(text, 'van[ ._-]?der|^o''|š', 'i')
    FOR text IN [username, email, first_name, last_name, employee_id, role, user_status,
                 delegate_username]])
