-- What each silver table holds per game.
SELECT 'game_headers' AS table_name, season_code, game_id,
    count(*) AS stored_rows, count(DISTINCT stored) AS distinct_rows, NULL::BIGINT AS points
FROM game_headers AS stored GROUP BY ALL
UNION ALL
SELECT 'box_scores', season_code, game_id, count(*), count(DISTINCT stored), sum(points)::BIGINT
FROM box_scores AS stored GROUP BY ALL
UNION ALL
SELECT 'game_comparisons', season_code, game_id, count(*), count(DISTINCT stored), NULL
FROM game_comparisons AS stored GROUP BY ALL
