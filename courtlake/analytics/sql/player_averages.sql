-- uses: stored_box_scores as averaged_rows
-- The gold figures of `averaged_rows`. Each is a mean of quotients, taken in whole units of
-- the 16th decimal, because DuckDB divides in floating point.
WITH quotients AS (
    SELECT player_id, season_code, player, unnest([
        {'figure': 1, 'top': points, 'bottom': 1::BIGINT},
        {'figure': 2, 'top': two_points_made, 'bottom': two_points_attempted},
        {'figure': 3, 'top': three_points_made, 'bottom': three_points_attempted},
        {'figure': 4, 'top': free_throws_made, 'bottom': free_throws_attempted},
        {'figure': 5, 'top': offensive_rebounds, 'bottom': 1},
        {'figure': 6, 'top': defensive_rebounds, 'bottom': 1},
        {'figure': 7, 'top': offensive_rebounds + defensive_rebounds, 'bottom': 1},
        {'figure': 8, 'top': assists, 'bottom': 1},
        {'figure': 9, 'top': steals, 'bottom': 1}], recursive := true)
    FROM averaged_rows
    WHERE phase = 'REGULARSEASON'
), scaled AS (
    SELECT *, CASE WHEN bottom > 0
        THEN sign(top) * ((abs(top)::HUGEINT * 20000000000000000 + bottom) // (2 * bottom))
    END AS units
    FROM quotients
), means AS (
    SELECT player_id, season_code, figure, min(player) AS player,
        sign(sum(units)) * (
            (abs(sum(units)) // nullif(count(units), 0) + 50000000000000) // 100000000000000
        ) / 100 AS mean
    FROM scaled
    GROUP BY player_id, season_code, figure
)
SELECT player_id, min(player) AS player, season_code,
    max(mean) FILTER (figure = 1) AS points_average,
    max(mean) FILTER (figure = 2) AS two_points_percentage,
    max(mean) FILTER (figure = 3) AS three_points_percentage,
    max(mean) FILTER (figure = 4) AS free_throw_percentage,
    max(mean) FILTER (figure = 5) AS average_offensive_rebounds,
    max(mean) FILTER (figure = 6) AS average_defensive_rebounds,
    max(mean) FILTER (figure = 7) AS average_total_rebounds,
    max(mean) FILTER (figure = 8) AS average_assists,
    max(mean) FILTER (figure = 9) AS average_steals
FROM means
GROUP BY player_id, season_code
