-- uses: played_lines
-- Regular-season scoring per player and year, against the year before.
WITH years AS (
    SELECT player_id, right(season_code, 4)::INT AS season_year, count(*) AS games,
        avg(points) AS points_per_game
    FROM played_lines
    WHERE phase = 'REGULARSEASON' AND points IS NOT NULL AND regexp_matches(season_code, '\d{4}$')
    GROUP BY ALL
)
SELECT this.*, previous.points_per_game AS previous_points_per_game,
    this.points_per_game - previous.points_per_game AS points_change
FROM years AS this
LEFT JOIN years AS previous
    ON previous.player_id = this.player_id AND previous.season_year = this.season_year - 1
