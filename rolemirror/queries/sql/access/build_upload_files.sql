-- uses: account_upload assignments_to_add assignments_to_delete
SELECT 1 AS upload_order, 'create_account' AS action, NULL AS cost_centre_code, username
FROM account_upload
UNION ALL
SELECT 2, 'add_assignment', cost_centre_code, username FROM assignments_to_add
UNION ALL
SELECT 3, 'delete_assignment', cost_centre_code, username FROM assignments_to_delete
