-- What removing repeated rows takes from each table and season.
WITH copies AS (
    SELECT 'game_headers' AS table_name, season_code, game_id, n
    FROM (SELECT *, count(*) AS n FROM game_headers GROUP BY ALL)
    UNION ALL
    SELECT 'box_scores', season_code, game_id, n
    FROM (SELECT *, count(*) AS n FROM box_scores GROUP BY ALL)
    UNION ALL
    SELECT 'game_comparisons', season_code, game_id, n
    FROM (SELECT *, count(*) AS n FROM game_comparisons GROUP BY ALL)
)
SELECT table_name, season_code, sum(n)::BIGINT AS rows_before, count(*) AS rows_after,
    sum(n - 1)::BIGINT AS rows_removed, count(DISTINCT game_id) FILTER (n > 1) AS games_affected
FROM copies
GROUP BY ALL
