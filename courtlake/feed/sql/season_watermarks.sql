-- uses: stored_codes
-- Each season's last stored game, and the answered games beyond it.
WITH seasons AS (
    SELECT season_code, max(game_code) AS last_game_code,
        coalesce(max(game_code) + 1, 1) AS next_game_code
    FROM (SELECT * FROM stored_codes UNION ALL SELECT season_code, NULL FROM api_responses)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT game_code) FROM api_responses AS r
    WHERE r.season_code = s.season_code AND game_code >= next_game_code AND status_code <> 429
) AS waiting_games
FROM seasons AS s
