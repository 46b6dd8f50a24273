-- uses: resolved_assignments
SELECT cost_centre_code, email, min(one.user_id) AS controller_id, min(other.user_id) AS cfo_id
FROM resolved_assignments AS one JOIN resolved_assignments AS other USING (cost_centre_code, email)
WHERE one.role = 'controller' AND other.role = 'cfo'
GROUP BY cost_centre_code, email
