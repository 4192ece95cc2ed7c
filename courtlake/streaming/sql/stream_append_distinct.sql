-- Per game of the batch, its distinct rows before and after.
WITH lines AS (
    SELECT * EXCLUDE (old), bool_or(old) AS was_stored
    FROM (SELECT *, true AS old FROM box_scores UNION ALL SELECT *, false FROM box_score_batch)
    GROUP BY ALL
)
SELECT season_code, game_id, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
    sum(points)::BIGINT AS points
FROM lines SEMI JOIN box_score_batch USING (season_code, game_id)
GROUP BY ALL
