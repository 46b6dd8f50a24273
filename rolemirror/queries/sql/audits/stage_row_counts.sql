-- uses: usable_mentions keep_first people_dim unmatched_people name_match_candidates
-- uses: required_accounts existing_accounts accounts_to_create
SELECT 'mentions' AS stage, count(*) AS row_count FROM usable_mentions
UNION ALL SELECT 'directory_rows', count(*) FROM staff_directory
UNION ALL SELECT 'directory_deduped', count(*) FROM keep_first
UNION ALL SELECT 'directory_matching', count(*) FROM keep_first SEMI JOIN people_dim USING (user_id)
UNION ALL SELECT 'unmatched_people', count(*) FROM unmatched_people
UNION ALL SELECT 'name_match_candidates', count(*) FROM name_match_candidates
UNION ALL SELECT 'required_accounts', count(*) FROM required_accounts
UNION ALL SELECT 'existing_accounts', count(*) FROM existing_accounts
UNION ALL SELECT 'accounts_to_create', count(*) FROM accounts_to_create
