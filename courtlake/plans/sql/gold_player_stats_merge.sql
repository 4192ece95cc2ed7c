-- uses: player_averages
-- Gold after fresh averages were merged into it.
SELECT * FROM player_averages
UNION ALL BY NAME
SELECT * FROM prior_player_stats ANTI JOIN player_averages USING (player_id, season_code)
