-- DuckDB's distance counts bytes, so each character in use is first given a single byte.
-- uses: still_unmatched
WITH people AS (
    SELECT user_id, replace(lower(regexp_replace(fullname, '-ext$', '')), ' ', '') AS spelling
    FROM still_unmatched
    WHERE spelling <> ''
), accounts AS (
    SELECT line_no, username, email, replace(lower(first_name || last_name), ' ', '') AS spelling
    FROM target_accounts
    WHERE role = 'Manager' AND user_status IS DISTINCT FROM 'Closed' AND spelling <> ''
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY place) AS letters,
           string_agg(chr(place), '' ORDER BY place) AS bytes
    FROM (
        SELECT letter, (row_number() OVER ())::INTEGER AS place
        FROM (
            SELECT unnest(string_split(spelling, '')) AS letter FROM people
            UNION
            SELECT unnest(string_split(spelling, '')) FROM accounts
        )
    )
), pairs AS (
    SELECT user_id, line_no, username, email,
           levenshtein(person.coded, account.coded)::INTEGER AS distance
    FROM (SELECT *, translate(spelling, letters, bytes) AS coded FROM people, alphabet) AS person
    JOIN (SELECT *, translate(spelling, letters, bytes) AS coded FROM accounts, alphabet) AS account
      ON length(person.coded) BETWEEN length(account.coded) - 2 AND length(account.coded) + 2
)
SELECT *, distance = min(distance) OVER (PARTITION BY user_id) AS is_closest
FROM pairs
WHERE distance <= 2
