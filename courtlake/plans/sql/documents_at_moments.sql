-- uses: game_moments
-- The newest answers up to each moment, as if the moment were a game.
SELECT season_code, moment AS game_code, api, body
FROM game_moments JOIN api_responses USING (season_code, game_code)
WHERE status_code <> 429 AND ingestion_time <= time
QUALIFY row_number() OVER (PARTITION BY moment, api ORDER BY ingestion_time DESC, attempt DESC) = 1
