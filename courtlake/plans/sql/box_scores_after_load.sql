-- uses: loaded_games, flatten_box_score
-- Every distinct stored or newly loaded box-score row, and whether it was stored before.
SELECT * EXCLUDE (old), bool_or(old) AS was_stored
FROM (
    SELECT *, true AS old FROM box_scores
    UNION ALL
    SELECT *, false FROM flatten_box_score SEMI JOIN loaded_games USING (game_id))
GROUP BY ALL
