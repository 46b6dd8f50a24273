-- uses: resolve_identities
SELECT * EXCLUDE (matched_by) FROM resolve_identities
