-- uses: team_results, reported_unit_totals
-- The bench's share per team, season and stat.
SELECT season_code, team_id, stat, count(*) AS games,
    sum(starters.reported)::BIGINT AS starters_total, sum(bench.reported)::BIGINT AS bench_total,
    bench_total / nullif(greatest(starters_total + bench_total, 0), 0) AS bench_share
FROM reported_unit_totals AS starters
JOIN reported_unit_totals AS bench USING (game_id, side, stat)
JOIN team_results USING (game_id)
WHERE starters.unit = 'starters' AND bench.unit = 'bench' AND home = (side = 'a')
GROUP BY season_code, team_id, stat
