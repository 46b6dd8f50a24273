-- The exact number of people per entity, by week and over all weeks.
-- uses: archived_mentions
SELECT entity, week_date, count(DISTINCT user_id) AS people
FROM archived_mentions
GROUP BY GROUPING SETS ((entity, week_date), (entity))
