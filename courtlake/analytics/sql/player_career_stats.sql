-- uses: played_lines
-- Career totals per player.
SELECT player_id, count(*) AS games, count(*) FILTER (is_starter = 1) AS starts,
    count(DISTINCT season_code) AS seasons, count(DISTINCT team_id) AS teams,
    sum(points)::BIGINT AS points, sum(total_rebounds)::BIGINT AS rebounds,
    sum(assists)::BIGINT AS assists,
    count(*) FILTER (len(list_filter(
        [points, total_rebounds, assists, steals, blocks_favour], lambda n: n >= 10)) >= 2
    ) AS double_doubles,
    max(points) AS best_points,
    first(game_id ORDER BY points DESC, game_id) FILTER (points IS NOT NULL) AS best_game_id
FROM played_lines
GROUP BY player_id
