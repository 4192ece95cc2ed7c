-- uses: document_pairings
-- The two documents of each pairing, as if it were a game.
SELECT season_code, pairing AS game_code,
    unnest(['Header', 'Boxscore']) AS api, unnest([header, boxscore]) AS body
FROM document_pairings
