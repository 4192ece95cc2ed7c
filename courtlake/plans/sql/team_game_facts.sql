-- uses: team_results, undisputed_comparisons
-- A row per decided game and team.
WITH lineups AS (
    SELECT game_id, team_id, count(DISTINCT player_id) AS players, max(points) AS top_points,
        first(player_id ORDER BY points DESC, player_id) FILTER (points IS NOT NULL)
            AS top_scorer_id
    FROM box_scores
    WHERE is_playing = 1 AND player_id <> ''
    GROUP BY ALL
)
SELECT game_id, team_id, r.season_code, r.round, r.phase, home, opponent_id, points_for,
    points_against, won,
    if(home, points_bench_a, points_bench_b) AS bench_points,
    if(home, max_lead_a, max_lead_b) AS max_lead,
    coalesce(players, 0) AS players_used, top_points, top_scorer_id
FROM team_results AS r
LEFT JOIN undisputed_comparisons USING (game_id)
LEFT JOIN lineups USING (game_id, team_id)
