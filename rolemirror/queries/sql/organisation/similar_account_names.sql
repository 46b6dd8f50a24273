WITH owners AS (
    SELECT lower(email) AS mailbox, lower(first_name) || ' ' || lower(last_name) AS name
    FROM target_accounts
    WHERE mailbox IS NOT NULL AND name IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY mailbox)
), pieces AS (
    SELECT mailbox, len(trigrams) AS size, unnest(trigrams) AS piece
    FROM (
        SELECT mailbox,
               list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS trigrams
        FROM owners
    )
)
SELECT a.mailbox AS email_a, b.mailbox AS email_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces AS a JOIN pieces AS b ON a.piece = b.piece AND a.mailbox < b.mailbox
GROUP BY a.mailbox, b.mailbox, a.size, b.size
HAVING similarity >= 0.7
