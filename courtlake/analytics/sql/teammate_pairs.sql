-- uses: team_results
-- The record of each pair of teammates with at least five common games.
WITH played AS (
    SELECT DISTINCT r.season_code, game_id, team_id, player_id, margin
    FROM team_results AS r JOIN box_scores USING (game_id, team_id)
    WHERE is_playing = 1 AND player_id <> ''
)
SELECT a.season_code, team_id, a.player_id AS player_a, b.player_id AS player_b,
    count(*) AS games, count(*) FILTER (a.margin > 0) AS wins, avg(a.margin) AS average_margin
FROM played AS a JOIN played AS b USING (game_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING games >= 5
