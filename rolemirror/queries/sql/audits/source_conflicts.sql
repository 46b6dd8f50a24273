-- uses: pad_numeric_codes cost_centre_dim usable_mentions people_dim
SELECT 'centre' AS kind, cost_centre_code AS key_value, count(DISTINCT line.name) AS variants,
       kept.name AS kept_name
FROM pad_numeric_codes AS line JOIN cost_centre_dim AS kept USING (cost_centre_code)
GROUP BY ALL HAVING variants > 1
UNION ALL
SELECT 'person', user_id, count(DISTINCT mention.fullname) AS variants, kept.fullname
FROM usable_mentions AS mention JOIN people_dim AS kept USING (user_id)
GROUP BY ALL HAVING variants > 1
