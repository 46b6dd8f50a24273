-- uses: account_texts
WITH patterns AS (
    SELECT user_id,
           string_split(regexp_replace(fullname, '-ext$', ''), ' ') AS words,
           words[1] || '.' || array_to_string(words[2:], '') AS name_pattern,
           string_split(lower(name_pattern), '.')[-1] AS ending,
           replace(regexp_escape(lower(name_pattern)), '\.', '.') AS expression
    FROM stored_users
    WHERE len(words) > 1
)
SELECT DISTINCT user_id, name_pattern, line_no, username
FROM patterns
JOIN account_texts ON if(contains(text, ending), regexp_matches(text, expression), false)
JOIN target_accounts USING (line_no)
