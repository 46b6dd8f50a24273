-- uses: unmatched_people name_match_candidates
SELECT *, unmatched - matched_people AS remaining
FROM (
    SELECT (SELECT count(*) FROM unmatched_people) AS unmatched,
           count(*) AS candidate_pairs,
           count(DISTINCT user_id) AS matched_people
    FROM name_match_candidates
)
