-- The undisputed lines of identified players who played.
SELECT * FROM (SELECT DISTINCT * FROM box_scores)
QUALIFY count(*) OVER (PARTITION BY game_player_id) = 1 AND is_playing = 1 AND player_id <> ''
