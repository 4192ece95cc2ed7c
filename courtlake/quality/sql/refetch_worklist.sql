-- uses: failed_documents
-- The documents that are missing or unusable, up to each season's last sound Header.
WITH games AS (
    SELECT DISTINCT season_code, game_code FROM api_responses AS r
    WHERE api IN ('Header', 'Boxscore', 'Comparison') AND game_code <= (
        SELECT max(game_code) FROM sound_headers AS h WHERE h.season_code = r.season_code)
), wanted AS (
    SELECT *, unnest(['Header', 'Boxscore', 'Comparison']) AS api FROM games
), asked AS (
    SELECT season_code, game_code, api, max(ingestion_time) AS last_asked,
        bool_and(status_code = 429) AS only_throttled
    FROM api_responses
    GROUP BY ALL
)
SELECT season_code, game_code, api,
    CASE
        WHEN last_asked IS NULL THEN 'never_asked'
        WHEN only_throttled THEN 'throttled'
        ELSE nullif(reason, 'no_header')
    END AS need,
    last_asked
FROM wanted
LEFT JOIN asked USING (season_code, game_code, api)
LEFT JOIN failed_documents USING (season_code, game_code, api)
WHERE need IS NOT NULL
