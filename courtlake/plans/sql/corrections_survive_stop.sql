-- uses: upsert_box_scores_by_key as averaged_rows, gold_player_stats_merge
-- Corrected silver and merged gold, side by side.
SELECT player_id, player, season_code, gold.* EXCLUDE (player_id, player, season_code),
    gold.player_id IS NOT NULL AS in_gold, coalesce(lines, 0) AS silver_rows, silver_points
FROM gold_player_stats_merge AS gold
FULL JOIN (
    SELECT player_id, season_code, count(*) AS lines, sum(points)::BIGINT AS silver_points
    FROM averaged_rows
    GROUP BY ALL
) USING (player_id, season_code)
