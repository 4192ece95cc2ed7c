-- uses: stored_codes
-- Each run of codes without a header, and the games in it whose Header has landed.
WITH gaps AS (
    SELECT season_code,
        lag(game_code, 1, 0) OVER (PARTITION BY season_code ORDER BY game_code) + 1 AS first_code,
        game_code - 1 AS last_code
    FROM stored_codes
    WHERE game_code >= 1
)
SELECT *, last_code - first_code + 1 AS missing_games, (
    SELECT count(DISTINCT game_code) FROM api_responses AS r
    WHERE r.season_code = gaps.season_code AND game_code BETWEEN first_code AND last_code
        AND api = 'Header' AND status_code = 200
) AS landed_games
FROM gaps
WHERE first_code <= last_code
