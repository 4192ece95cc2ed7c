-- uses: latest_responses
-- Documents with their JSON, if any. DuckDB also admits NaN and trailing commas.
SELECT *, printf('%s_%03d', season_code, game_code) AS game_id,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM latest_responses
