-- The resolved assignments, with the username each needs.
-- uses: resolved_assignments
SELECT *, email || if(role = 'cfo', '_CFO', '_CONT') AS username FROM resolved_assignments
