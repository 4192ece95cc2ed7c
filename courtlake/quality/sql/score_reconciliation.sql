-- uses: team_results
-- The sides whose players' points don't add up to the final score.
SELECT game_id, if(home, 'a', 'b') AS side, team_id, points_for AS header_score,
    count(game_player_id) AS player_rows, sum(points)::BIGINT AS player_points,
    player_points - points_for AS difference
FROM team_results LEFT JOIN (SELECT DISTINCT * FROM box_scores) USING (game_id, team_id)
GROUP BY game_id, home, team_id, points_for
HAVING difference IS DISTINCT FROM 0
