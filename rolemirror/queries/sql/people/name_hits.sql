-- Each unmatched person with each open main account row that has their name; every pair is tried.
-- uses: unmatched_people account_texts
WITH patterns AS (
    SELECT code AS user_id,
           string_split(regexp_replace(user_fullname, '-ext$', ''), ' ') AS words,
           words[1] || '.' || array_to_string(words[2:], '') AS name_pattern,
           string_split(lower(name_pattern), '.')[-1] AS ending,
           replace(regexp_escape(lower(name_pattern)), '\.', '.') AS expression
    FROM unmatched_people
    WHERE len(words) > 1
), found AS (
    SELECT DISTINCT user_id, name_pattern, line_no
    FROM patterns
    JOIN account_texts ON if(contains(text, ending), regexp_matches(text, expression), false)
)
SELECT *
FROM found JOIN target_accounts USING (line_no)
WHERE role = 'Manager' AND user_status IS DISTINCT FROM 'Closed'
