-- uses: team_results
-- Regular-season tables.
SELECT season_code, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
    count(*) FILTER (won AND home) AS home_wins, count(*) FILTER (won AND NOT home) AS away_wins,
    sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
    rank() OVER (
        PARTITION BY season_code ORDER BY wins DESC, sum(margin) DESC, sum(points_for) DESC
    )::INT AS place
FROM team_results
WHERE phase = 'REGULARSEASON'
GROUP BY season_code, team_id
