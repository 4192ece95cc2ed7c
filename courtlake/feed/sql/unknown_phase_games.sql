-- uses: sound_headers
-- The games of no known stage, per season and label.
SELECT season_code, label, count(*) AS games,
    string_agg(game_code::VARCHAR, ',' ORDER BY game_code) AS game_codes
FROM sound_headers
WHERE bucket = 'unknown'
GROUP BY ALL
