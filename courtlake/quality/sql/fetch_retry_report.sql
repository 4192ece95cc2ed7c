-- Throttling, errors and re-fetches per season and api.
WITH responses AS (
    SELECT *, count(DISTINCT ingestion_time) FILTER (status_code <> 429)
        OVER (PARTITION BY season_code, api, game_code) AS answered_runs
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT season_code, api, count(*) AS responses, count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors,
    count(DISTINCT game_code) AS games,
    count(DISTINCT game_code) FILTER (answered_runs = 0) AS games_unanswered,
    count(DISTINCT game_code) FILTER (answered_runs > 1) AS games_refetched,
    max(attempt) AS max_attempt
FROM responses
GROUP BY ALL
