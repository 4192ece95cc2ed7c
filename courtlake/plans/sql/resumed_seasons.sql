-- uses: season_watermarks
-- A load plan: every season from after its last stored game.
SELECT season_code, next_game_code AS start_code, 50 AS failure_limit FROM season_watermarks
