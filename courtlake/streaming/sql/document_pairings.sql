-- uses: answers_of_fetched_games
-- Each Boxscore with each Header of its game, numbered from the newest.
SELECT season_code, game_code, header.body AS header, boxscore.body AS boxscore,
    row_number() OVER (ORDER BY header.ingestion_time DESC, header.attempt DESC NULLS LAST,
        boxscore.ingestion_time DESC, boxscore.attempt DESC NULLS LAST) AS pairing
FROM answers_of_fetched_games AS header
JOIN answers_of_fetched_games AS boxscore USING (season_code, game_code)
WHERE header.api = 'Header' AND boxscore.api = 'Boxscore'
