-- uses: played_lines
-- Shooting totals per player, season and stage.
WITH lines AS (
    SELECT *, unnest([if(phase = 'REGULARSEASON', 'regular', 'other'), 'all']) AS stage,
        two_points_attempted + three_points_attempted + 0.44 * free_throws_attempted AS shots
    FROM played_lines
    WHERE COLUMNS('^points$|_made$|_attempted$') IS NOT NULL
)
SELECT player_id, season_code, stage, count(*) AS games, sum(points)::BIGINT AS points,
    sum(two_points_made) / nullif(greatest(sum(two_points_attempted), 0), 0) AS two_point_rate,
    sum(three_points_made) / nullif(greatest(sum(three_points_attempted), 0), 0)
        AS three_point_rate,
    sum(free_throws_made) / nullif(greatest(sum(free_throws_attempted), 0), 0) AS free_throw_rate,
    sum(points)::DOUBLE / nullif(greatest(2 * sum(shots), 0), 0) AS true_shooting
FROM lines
GROUP BY ALL
