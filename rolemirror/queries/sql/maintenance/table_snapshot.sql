-- uses: people_dim
SELECT *, NULL::VARCHAR AS lastname, NULL::VARCHAR AS firstname, NULL::VARCHAR AS email,
       NULL::VARCHAR AS hr_id
FROM people_dim
