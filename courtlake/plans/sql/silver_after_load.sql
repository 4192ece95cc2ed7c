-- uses: box_scores_after_load, flatten_header, flatten_comparison
-- One row for every distinct row of the three silver tables after a load.
WITH headers AS (
    SELECT * EXCLUDE (old), bool_or(old) AS was_stored
    FROM (
        SELECT *, true AS old FROM game_headers
        UNION ALL
        SELECT *, false FROM flatten_header SEMI JOIN loaded_games USING (game_id))
    GROUP BY ALL
), comparisons AS (
    SELECT * EXCLUDE (old), bool_or(old) AS was_stored
    FROM (
        SELECT *, true AS old FROM game_comparisons
        UNION ALL
        SELECT *, false FROM flatten_comparison SEMI JOIN loaded_games USING (game_id))
    GROUP BY ALL
)
SELECT 'box_scores' AS table_name, season_code, game_id, was_stored, points
FROM box_scores_after_load
UNION ALL SELECT 'game_headers', season_code, game_id, was_stored, NULL FROM headers
UNION ALL SELECT 'game_comparisons', season_code, game_id, was_stored, NULL FROM comparisons
