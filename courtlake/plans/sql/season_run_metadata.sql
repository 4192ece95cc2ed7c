-- uses: walked_games
-- The counters of each season's run record.
SELECT season_code, count(bucket) AS total_games,
    count(*) FILTER (bucket = 'regular_season') AS regular_season_games,
    count(*) FILTER (bucket = 'top32') AS top32_games,
    count(*) FILTER (bucket = 'top16') AS top16_games,
    count(*) FILTER (bucket = 'playoff') AS playoff_games,
    count(*) FILTER (bucket = 'final_four') AS final_four_games,
    count(*) FILTER (bucket = 'quarter_finals') AS quarter_finals_games,
    count(*) FILTER (bucket = 'semi_finals') AS semi_finals_games,
    count(*) FILTER (bucket = 'finals') AS finals_games,
    count(*) FILTER (bucket = 'unknown') AS unknown_games,
    sum(failures)::BIGINT AS failed_extractions,
    50 AS failed_extractions_limit,
    1::BIGINT AS game_code_start,
    max(game_code) AS game_code_counter
FROM walked_games
WHERE loaded
GROUP BY season_code
