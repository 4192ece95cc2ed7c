-- uses: played_lines
-- The top ten regular-season averages per season and stat.
SELECT season_code, stat, player_id, count(*) AS games, avg(value) AS per_game,
    rank() OVER (PARTITION BY season_code, stat ORDER BY sum(value) / count(*) DESC)::INT AS place
FROM (UNPIVOT played_lines ON points, total_rebounds, assists, steals, valuation
    INTO NAME stat VALUE value)
WHERE phase = 'REGULARSEASON'
GROUP BY season_code, stat, player_id
HAVING games >= 5
QUALIFY place <= 10
