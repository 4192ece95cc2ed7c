-- uses: played_lines
-- Output per 40 minutes, per player and season.
SELECT player_id, season_code, count(*) AS games,
    sum(split_part(minutes, ':', 1)::INT * 60 + split_part(minutes, ':', 2)::INT)::BIGINT
        AS seconds_played,
    sum(points) * 2400 / seconds_played AS points_per_40,
    sum(total_rebounds) * 2400 / seconds_played AS rebounds_per_40,
    sum(assists) * 2400 / seconds_played AS assists_per_40
FROM played_lines
WHERE points + total_rebounds + assists IS NOT NULL
    AND regexp_full_match(minutes, '\d{1,3}:[0-5]\d')
GROUP BY player_id, season_code
HAVING seconds_played > 0
