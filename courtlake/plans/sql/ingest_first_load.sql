-- uses: walked_games, flatten_box_score, flatten_comparison
-- Per loaded game, the rows that a first load writes to each table.
WITH bronze AS (
    SELECT game_id, count(*) FILTER (json_valid(body)) AS n FROM parsed_documents GROUP BY ALL
), lines AS (
    SELECT game_id, count(*) AS n, sum(points)::BIGINT AS points
    FROM (SELECT DISTINCT * FROM flatten_box_score)
    GROUP BY ALL
)
SELECT season_code, game_code, bronze.n AS bronze_rows,
    (bucket IS NOT NULL)::BIGINT AS header_rows,
    coalesce(lines.n, 0) AS box_score_rows,
    (game_id IN (SELECT game_id FROM flatten_comparison))::BIGINT AS comparison_rows,
    failures AS failed_documents, points
FROM walked_games JOIN bronze USING (game_id) LEFT JOIN lines USING (game_id)
WHERE loaded
