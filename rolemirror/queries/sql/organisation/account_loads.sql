-- For each account in each role, the exact number of cost centres that it holds.
SELECT role, count(DISTINCT cost_centre_code) AS centres
FROM target_assignments
WHERE role || username || cost_centre_code IS NOT NULL
GROUP BY role, username
