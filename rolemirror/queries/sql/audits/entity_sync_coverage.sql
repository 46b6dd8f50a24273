-- uses: pad_numeric_codes assignment_bridge resolved_assignments assignments_to_add
WITH owners AS (
    SELECT cost_centre_code, entity
    FROM pad_numeric_codes
    WHERE cost_centre_code IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY cost_centre_code)
), counted AS (
    SELECT cost_centre_code, 'centre' AS kind FROM owners
    UNION ALL SELECT cost_centre_code, 'assignment' FROM assignment_bridge
    UNION ALL SELECT cost_centre_code, 'resolved' FROM resolved_assignments
    UNION ALL SELECT cost_centre_code, 'addition' FROM assignments_to_add
)
SELECT entity,
       count(*) FILTER (kind = 'centre') AS centres,
       count(*) FILTER (kind = 'assignment') AS assignments,
       count(*) FILTER (kind = 'resolved') AS resolved,
       count(*) FILTER (kind = 'addition') AS to_add,
       (resolved - to_add) / nullif(assignments, 0) AS in_sync_share
FROM owners JOIN counted USING (cost_centre_code)
GROUP BY entity
