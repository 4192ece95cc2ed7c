-- uses: loaded_games, flatten_box_score
-- The box-score table after a load into an empty database.
SELECT DISTINCT * FROM flatten_box_score SEMI JOIN loaded_games USING (game_id)
