-- uses: people_dim
SELECT user_id, fullname,
       if(len(words) > 1, words[1] || '.' || array_to_string(words[2:], ''), NULL) AS name_pattern
FROM (SELECT *, string_split(regexp_replace(fullname, '-ext$', ''), ' ') AS words FROM people_dim)
