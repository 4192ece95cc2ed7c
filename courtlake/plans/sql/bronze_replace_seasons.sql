-- uses: latest_responses
-- Bronze after each fetched season and api was replaced.
WITH fetched AS (
    SELECT season_code, game_code, api, ingestion_time, body AS raw_json
    FROM latest_responses
    WHERE json_valid(body)
)
SELECT * FROM fetched
UNION ALL
SELECT * FROM raw_documents ANTI JOIN fetched USING (season_code, api)
WHERE api IN ('Header', 'Boxscore', 'Comparison')
