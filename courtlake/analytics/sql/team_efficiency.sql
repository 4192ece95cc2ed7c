-- Pace and ratings per team and season.
WITH lines AS (SELECT DISTINCT * FROM box_scores), usable AS (
    SELECT season_code, game_id
    FROM lines
    GROUP BY ALL
    HAVING count(DISTINCT team_id) = 2 AND count(team_id) = count(*)
        AND count(DISTINCT game_player_id) = count(*)
), sides AS (
    SELECT season_code, game_id, team_id, sum(coalesce(points, 0))::DOUBLE AS points,
        sum(coalesce(two_points_attempted, 0) + coalesce(three_points_attempted, 0)
            + 0.44 * coalesce(free_throws_attempted, 0) + coalesce(turnovers, 0)
            - coalesce(offensive_rebounds, 0)) AS possessions
    FROM lines SEMI JOIN usable USING (season_code, game_id)
    GROUP BY ALL
)
SELECT season_code, own.team_id, count(*) AS games, avg(own.possessions)::DOUBLE AS pace,
    100 * sum(own.points) / nullif(greatest(sum(own.possessions), 0), 0) AS offensive_rating,
    100 * sum(other.points) / nullif(greatest(sum(other.possessions), 0), 0) AS defensive_rating
FROM sides AS own JOIN sides AS other USING (season_code, game_id)
WHERE own.team_id <> other.team_id
GROUP BY ALL
