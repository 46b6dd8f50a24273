-- Each name match with the last held-out verdict on it, if there is one.
-- uses: name_hits
SELECT user_id, line_no,
       arg_max(confirmed, review_id) FILTER (reviewed_at >= '2025-01-01') AS label
FROM name_hits LEFT JOIN match_reviews USING (user_id, username)
GROUP BY user_id, line_no
