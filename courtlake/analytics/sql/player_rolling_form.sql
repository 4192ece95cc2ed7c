-- uses: played_lines
-- Moving and cumulative means after each line.
SELECT game_player_id, player_id, season_code, (row_number() OVER season)::INT AS game_number,
    avg(points) OVER (season ROWS 4 PRECEDING) AS points_last_5,
    avg(valuation) OVER (season ROWS 4 PRECEDING) AS valuation_last_5,
    avg(points) OVER season AS points_to_date
FROM played_lines
WINDOW season AS (PARTITION BY player_id, season_code ORDER BY round, game_player_id)
