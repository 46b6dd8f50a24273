-- The entries in the lists of this week's file and of the archived ones.
-- uses: weekly_lines
WITH lists AS (
    SELECT *, 'controller' AS role, string_split(controllers, ',') AS pieces FROM weekly_lines
    UNION ALL
    SELECT *, 'cfo', string_split(cfos, ',') FROM weekly_lines
), tokens AS (
    SELECT week_date, entity, line_no, role, cost_centre_code,
           (generate_subscripts(pieces, 1) - 1)::INTEGER AS list_pos,
           regexp_replace(unnest(pieces), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS token
    FROM lists
)
SELECT *,
       nullif(regexp_extract(token, '^[^()]*\(([^)]+)\)', 1), '') AS user_id,
       if(user_id IS NULL, NULL,
          regexp_replace(split_part(token, '(', 1), '[\pZ\t-\r\x85]+$', '')) AS fullname
FROM tokens
WHERE token <> ''
