-- The newest answer of each game and api that wasn't throttled.
SELECT season_code, game_code, api, attempt, status_code, ingestion_time, body
FROM api_responses
WHERE api IN ('Header', 'Boxscore', 'Comparison') AND status_code <> 429
QUALIFY row_number() OVER (
    PARTITION BY season_code, game_code, api ORDER BY ingestion_time DESC, attempt DESC) = 1
