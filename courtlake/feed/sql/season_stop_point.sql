-- uses: walked_games
-- Where and why each season's load ends.
WITH seasons AS (
    SELECT season_code,
        max(game_code) FILTER (loaded) AS last_game_code,
        count(*) FILTER (loaded) AS games_loaded,
        count(*) FILTER (loaded AND bucket = 'final_four') AS final_four_games,
        (sum(failures) FILTER (loaded))::BIGINT AS failed_documents,
        count(*) FILTER (NOT loaded) AS games_cut
    FROM walked_games
    GROUP BY ALL
)
SELECT season_code, last_game_code,
    CASE
        WHEN final_four_games = 4 THEN 'final_four'
        WHEN failed_documents > 50 THEN 'failure_limit'
        ELSE 'end_of_input'
    END AS stop_reason,
    games_loaded, final_four_games, failed_documents, games_cut
FROM seasons
