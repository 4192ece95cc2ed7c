-- uses: flatten_box_score
-- Each count that differs between the single stored and the single fresh version of a line.
WITH versions AS (
    SELECT * FROM (
        SELECT *, false AS fresh FROM box_scores UNION SELECT *, true FROM flatten_box_score)
    QUALIFY count(*) OVER (PARTITION BY game_player_id, fresh) = 1
), figures AS (
    FROM (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY game_player_id) = 2)
    UNPIVOT INCLUDE NULLS (value FOR field IN (
        points, two_points_made, two_points_attempted, three_points_made, three_points_attempted,
        free_throws_made, free_throws_attempted, offensive_rebounds, defensive_rebounds,
        total_rebounds, assists, steals, turnovers, blocks_favour, blocks_against,
        fouls_committed, fouls_received, valuation, plus_minus))
)
SELECT game_player_id, field,
    max(value) FILTER (NOT fresh) AS stored_value, max(value) FILTER (fresh) AS fresh_value
FROM figures
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM fresh_value
