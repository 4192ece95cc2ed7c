-- A load plan: every landed season from its first game.
SELECT DISTINCT season_code, 1::BIGINT AS start_code, 50 AS failure_limit FROM api_responses
