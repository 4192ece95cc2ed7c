-- uses: undisputed_headers, reported_unit_totals
-- The reported starter and bench totals that differ from the box score's.
WITH sums AS (
    SELECT game_id, team_id, if(is_starter = 1, 'starters', 'bench') AS unit, name AS stat,
        sum(value)::BIGINT AS summed
    FROM (UNPIVOT (SELECT DISTINCT * FROM box_scores) ON turnovers, steals, assists, points)
    GROUP BY ALL
)
SELECT game_id, side, unit, stat, reported, summed
FROM reported_unit_totals
JOIN undisputed_headers USING (game_id)
JOIN sums USING (game_id, unit, stat)
WHERE team_id = if(side = 'a', team_id_a, team_id_b) AND reported <> summed
