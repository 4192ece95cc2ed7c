-- uses: walked_games
-- The games that a run writes.
SELECT season_code, game_code, game_id FROM walked_games WHERE loaded
