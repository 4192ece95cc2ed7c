-- Every answered fetch that is JSON, once.
SELECT DISTINCT season_code, game_code, api, ingestion_time, attempt, body AS raw_json
FROM api_responses
WHERE api IN ('Header', 'Boxscore', 'Comparison') AND status_code <> 429 AND json_valid(body)
