-- uses: flatten_box_score, flatten_comparison, failed_documents
-- Per game, what silver and the failure table hold once everything has arrived.
WITH games AS (
    SELECT season_code, game_code, game_id, count(reason) AS failures
    FROM parsed_documents LEFT JOIN failed_documents USING (season_code, game_code, api)
    GROUP BY ALL
), lines AS (
    SELECT game_id, count(*) AS n, sum(points)::BIGINT AS points
    FROM (SELECT DISTINCT * FROM flatten_box_score)
    GROUP BY ALL
)
SELECT games.season_code, games.game_code, phase, coalesce(n, 0) AS box_score_rows,
    (game_id IN (SELECT game_id FROM flatten_comparison))::BIGINT AS comparison_rows,
    failures AS failed_documents, points
FROM games LEFT JOIN sound_headers USING (game_id) LEFT JOIN lines USING (game_id)
