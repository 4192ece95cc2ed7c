-- The stored dates that don't exist or lie outside their season.
SELECT DISTINCT season_code, game_id, date,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date >= '1900'
        THEN TRY_CAST(date AS DATE)
    END AS game_date,
    year(game_date - INTERVAL 8 MONTH)::INT AS date_season,
    if(game_date IS NULL, 'bad_date', 'wrong_season') AS problem
FROM game_headers
WHERE date_season::VARCHAR IS DISTINCT FROM right(season_code, 4)
