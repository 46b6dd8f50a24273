-- The deletion upload without the rows that a guard holds back.
-- uses: guarded_deletions
SELECT cost_centre_code, cost_centre, username, role, cost_centre_status,
       cost_centre_code || '_' || username AS cc_username
FROM target_assignments
WHERE line_no IN (SELECT line_no FROM guarded_deletions WHERE decision = 'delete')
