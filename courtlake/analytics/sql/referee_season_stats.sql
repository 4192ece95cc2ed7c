-- uses: team_results
-- Games, home wins and fouls per referee and season.
WITH seats AS (
    SELECT DISTINCT season_code, game_id, won, fouls_a + fouls_b AS fouls,
        upper(trim(unnest([referee_1, referee_2, referee_3]), ' ')) AS referee
    FROM team_results
    WHERE home
)
SELECT season_code, referee, count(*) AS games, avg(won::INT) AS home_win_share,
    avg(fouls) AS average_fouls
FROM seats
WHERE referee <> ''
GROUP BY ALL
