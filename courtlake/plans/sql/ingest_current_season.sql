-- uses: resumed_current_seasons as load_plan, silver_after_load
-- The current seasons' games after the scheduled run.
SELECT season_code, game_id,
    count(*) FILTER (table_name = 'game_headers') AS header_rows,
    count(*) FILTER (table_name = 'box_scores') AS box_score_rows,
    count(*) FILTER (table_name = 'game_comparisons') AS comparison_rows,
    sum(points)::BIGINT AS points,
    NOT bool_or(was_stored) AS is_new
FROM silver_after_load
WHERE season_code IN (SELECT season_code FROM api_responses WHERE season_code LIKE '%2025')
GROUP BY ALL
