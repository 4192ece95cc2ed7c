-- uses: resumed_current_seasons as load_plan, box_scores_after_load as averaged_rows
-- uses: gold_player_stats_merge
-- Gold after the scheduled ingest and the merge that follows it.
SELECT * FROM gold_player_stats_merge
