-- uses: append_box_scores_distinct as averaged_rows, player_averages
-- Gold after only the batch's player seasons were recomputed.
WITH touched AS (SELECT * FROM box_score_batch WHERE phase = 'REGULARSEASON')
SELECT *, true AS refreshed FROM player_averages SEMI JOIN touched USING (player_id, season_code)
UNION ALL BY NAME
SELECT *, false AS refreshed
FROM prior_player_stats ANTI JOIN touched USING (player_id, season_code)
