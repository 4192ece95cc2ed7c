-- uses: requested_reloads as load_plan, silver_after_load
-- What each requested season gained.
WITH ends AS (
    SELECT season_code, max(game_code) AS last_game_code FROM loaded_games GROUP BY ALL
)
SELECT season_code, request_id, start_code, last_game_code,
    count(*) FILTER (table_name = 'game_headers' AND NOT was_stored) AS new_header_rows,
    count(*) FILTER (table_name = 'box_scores' AND NOT was_stored) AS new_box_score_rows,
    count(*) FILTER (table_name = 'game_comparisons' AND NOT was_stored) AS new_comparison_rows
FROM load_plan LEFT JOIN ends USING (season_code) LEFT JOIN silver_after_load USING (season_code)
GROUP BY ALL
