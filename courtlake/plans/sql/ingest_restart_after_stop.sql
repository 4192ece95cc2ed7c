-- uses: resumed_seasons as load_plan, silver_after_load
-- Silver per season after one uninterrupted catch-up load.
SELECT season_code,
    count(*) FILTER (table_name = 'game_headers') AS header_rows,
    count(*) FILTER (table_name = 'box_scores') AS box_score_rows,
    count(*) FILTER (table_name = 'game_comparisons') AS comparison_rows,
    sum(points)::BIGINT AS points,
    1 + coalesce(max(TRY_CAST(regexp_extract(split_part(game_id, '_', 2), '^\d{1,18}$') AS BIGINT))
        FILTER (table_name = 'game_headers'), 0) AS next_game_code
FROM silver_after_load FULL JOIN load_plan USING (season_code)
GROUP BY season_code
