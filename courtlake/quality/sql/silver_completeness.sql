-- The games without a header, without a comparison or without exactly two box-score teams.
WITH headers AS (
    SELECT season_code, game_id, count(DISTINCT h) AS n FROM game_headers AS h GROUP BY ALL
), lines AS (
    SELECT season_code, game_id, count(DISTINCT b) AS n, count(DISTINCT team_id) AS teams
    FROM box_scores AS b
    GROUP BY ALL
), comparisons AS (
    SELECT season_code, game_id, count(DISTINCT c) AS n FROM game_comparisons AS c GROUP BY ALL
)
SELECT season_code, game_id, coalesce(headers.n, 0) AS header_rows,
    coalesce(lines.n, 0) AS box_score_rows, coalesce(comparisons.n, 0) AS comparison_rows,
    coalesce(teams, 0) AS box_score_teams
FROM headers
FULL JOIN lines USING (season_code, game_id)
FULL JOIN comparisons USING (season_code, game_id)
WHERE NOT (header_rows > 0 AND comparison_rows > 0 AND box_score_teams = 2)
