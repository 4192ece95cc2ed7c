-- uses: freshly_loaded_box_scores as averaged_rows, player_averages
-- Gold after the whole chain ran on an empty database.
SELECT * FROM player_averages
