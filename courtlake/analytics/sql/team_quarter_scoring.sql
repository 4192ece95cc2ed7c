-- uses: team_results
-- Scoring and comebacks per team, season and quarter.
WITH games AS (
    SELECT season_code, team_id, won, home, unnest([1, 2, 3, 4]) AS quarter,
        [*COLUMNS('score_quarter_._a')] AS a, [*COLUMNS('score_quarter_._b')] AS b
    FROM team_results
    WHERE COLUMNS('score_quarter') IS NOT NULL
), quarters AS (
    SELECT *, if(home, a, b) AS own, if(home, b, a) AS other,
        list_sum(own[1:quarter]) < list_sum(other[1:quarter]) AS behind
    FROM games
)
SELECT season_code, team_id, quarter, count(*) AS games, avg(own[quarter]) AS average_for,
    avg(other[quarter]) AS average_against, count(*) FILTER (behind) AS games_trailing,
    count(*) FILTER (behind AND won) AS comeback_wins
FROM quarters
GROUP BY ALL
