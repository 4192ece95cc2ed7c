-- uses: player_averages
-- Gold once all box-score rows have arrived.
SELECT * FROM player_averages
