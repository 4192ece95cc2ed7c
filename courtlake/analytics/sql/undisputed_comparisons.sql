-- The comparisons whose game has no other, different row.
SELECT * FROM (SELECT DISTINCT * FROM game_comparisons)
QUALIFY count(*) OVER (PARTITION BY game_id) = 1
