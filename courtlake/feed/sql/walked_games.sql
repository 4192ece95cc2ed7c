-- uses: whole_seasons as load_plan, failed_documents
-- The games of `load_plan`, and whether each lies at or before its season's stop.
WITH games AS (
    SELECT season_code, game_code, d.game_id, failure_limit, bucket, count(reason) AS failures
    FROM parsed_documents AS d
    JOIN load_plan USING (season_code)
    LEFT JOIN failed_documents USING (season_code, game_code, api)
    LEFT JOIN sound_headers USING (season_code, game_code)
    WHERE game_code >= start_code
    GROUP BY ALL
), tallied AS (
    SELECT *,
        count(*) FILTER (bucket = 'final_four') OVER so_far >= 4
            OR sum(failures) OVER so_far > failure_limit AS stops
    FROM games
    WINDOW so_far AS (PARTITION BY season_code ORDER BY game_code)
)
SELECT *,
    coalesce(game_code <= min(game_code) FILTER (stops) OVER (PARTITION BY season_code), true)
        AS loaded
FROM tallied
