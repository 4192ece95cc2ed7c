-- Each game at each of its times, under a game code and id of its own.
SELECT *, row_number() OVER (ORDER BY season_code, game_code, time) AS moment,
    printf('%s_%03d', season_code, moment) AS moment_id,
    lead(time) OVER (PARTITION BY season_code, game_code ORDER BY time) AS next_time
FROM (SELECT DISTINCT season_code, game_code, ingestion_time AS time FROM api_responses)
