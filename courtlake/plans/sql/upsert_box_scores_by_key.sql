-- The table after the batch's unambiguous keys were replaced.
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM box_score_batch)
    QUALIFY count(*) OVER (PARTITION BY game_player_id) = 1
)
SELECT * FROM box_scores ANTI JOIN accepted USING (game_player_id)
UNION ALL
SELECT * FROM accepted
