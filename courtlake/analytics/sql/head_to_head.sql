-- uses: team_results
-- The record between every two teams that have met.
SELECT team_id AS team_1, opponent_id AS team_2, count(*) AS games,
    count(DISTINCT season_code) AS seasons, count(*) FILTER (won) AS wins_1,
    count(*) FILTER (NOT won) AS wins_2, avg(margin) AS average_margin,
    max(abs(margin)) AS largest_margin
FROM team_results
WHERE team_id < opponent_id
GROUP BY ALL
