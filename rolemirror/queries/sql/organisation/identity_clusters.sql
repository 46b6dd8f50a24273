WITH RECURSIVE records AS (
    SELECT {'is_account': false, 'line_no': line_no} AS node,
           nullif(lower(trim(email, ' ')), '') AS mailbox, nullif(user_id, '') AS user_id,
           nullif(hr_id, '') AS hr_id, NULL::VARCHAR AS employee_id
    FROM staff_directory
    UNION ALL
    SELECT {'is_account': true, 'line_no': line_no}, nullif(lower(trim(email, ' ')), ''),
           NULL, NULL, employee_id
    FROM target_accounts
), links AS (
    SELECT a.node AS one, b.node AS other FROM records AS a JOIN records AS b USING (mailbox)
    UNION SELECT a.node, b.node FROM records AS a JOIN records AS b USING (user_id)
    UNION SELECT a.node, b.node FROM records AS a JOIN records AS b USING (hr_id)
    UNION SELECT a.node, b.node FROM records AS a JOIN records AS b ON a.employee_id = b.user_id
    UNION SELECT a.node, b.node FROM records AS a JOIN records AS b ON a.employee_id = b.hr_id
), reach AS (
    SELECT node, node AS reached FROM records
    UNION
    SELECT node, other
    FROM reach JOIN (FROM links UNION SELECT other, one FROM links) ON reached = one
)
SELECT if(node.is_account, 'account', 'directory') AS origin,
       node.line_no AS line_no,
       if(min(reached).is_account, 'account', 'directory') AS cluster_origin,
       min(reached).line_no AS cluster_line_no,
       count(*) AS cluster_size
FROM reach
GROUP BY node
