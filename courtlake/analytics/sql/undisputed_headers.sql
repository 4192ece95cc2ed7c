-- The headers whose game has no other, different row.
SELECT * FROM (SELECT DISTINCT * FROM game_headers) QUALIFY count(*) OVER (PARTITION BY game_id) = 1
