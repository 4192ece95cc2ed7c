-- Every streamed answer, and the stored documents of the games that have one.
WITH streamed AS (
    SELECT DISTINCT season_code, game_code, api, ingestion_time, attempt, body
    FROM api_responses
    WHERE api IN ('Header', 'Boxscore', 'Comparison') AND status_code <> 429
)
SELECT * FROM streamed
UNION ALL
SELECT season_code, game_code, api, ingestion_time, NULL, raw_json
FROM raw_documents SEMI JOIN streamed USING (season_code, game_code)
