-- uses: player_averages
-- Gold after its first run.
SELECT * FROM player_averages
