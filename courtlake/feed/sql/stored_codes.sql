-- The game code of each stored header, or null if its id holds none.
SELECT DISTINCT season_code,
    TRY_CAST(regexp_extract(split_part(game_id, '_', 2), '^\d{1,18}$') AS BIGINT) AS game_code
FROM game_headers
