-- uses: unmatched_people name_match_candidates
SELECT code AS user_id,
       count(DISTINCT hit.email) AS candidate_emails,
       CASE candidate_emails WHEN 0 THEN 'no_match' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
           AS outcome,
       if(candidate_emails = 1, min(hit.email), NULL) AS email
FROM unmatched_people LEFT JOIN name_match_candidates AS hit ON code = hit.user_id
GROUP BY code
