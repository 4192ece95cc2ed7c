-- When each of a game's documents was first delivered.
WITH deliveries AS (
    SELECT *, CASE WHEN json_valid(body) THEN status_code = 200 AND json_type(body) = 'OBJECT' END
        AS delivered
    FROM api_responses
), games AS (
    SELECT season_code, game_code,
        min(ingestion_time) FILTER (delivered AND api = 'Header') AS header_time,
        min(ingestion_time) FILTER (delivered AND api = 'Boxscore') AS boxscore_time,
        min(ingestion_time) FILTER (delivered AND api = 'Comparison') AS comparison_time,
        [header_time, boxscore_time, comparison_time] AS times
    FROM deliveries
    GROUP BY season_code, game_code
)
SELECT * EXCLUDE (times), if(list_count(times) = 3, list_max(times), NULL) AS ready_time,
    (3 - list_count(times))::INT AS missing_documents
FROM games
