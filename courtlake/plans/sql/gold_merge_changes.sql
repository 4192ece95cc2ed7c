-- uses: player_averages
-- What the merge would do to each player season.
WITH old AS (
    SELECT player_id, season_code, [*COLUMNS('average|percentage')] AS figures
    FROM prior_player_stats
), new AS (
    SELECT player_id, season_code, [*COLUMNS('average|percentage')] AS figures
    FROM player_averages
), compared AS (
    SELECT player_id, season_code, old.figures AS was, new.figures AS now,
        CASE WHEN was IS NOT NULL AND now IS NOT NULL THEN len(list_filter(range(1, 10),
            lambda i: (was[i] IS NULL) <> (now[i] IS NULL) OR abs(was[i] - now[i]) > 0.001))
        END::INT AS changed_figures
    FROM old FULL JOIN new USING (player_id, season_code)
)
SELECT player_id, season_code,
    CASE
        WHEN changed_figures > 0 THEN 'update'
        WHEN changed_figures = 0 THEN 'unchanged'
        WHEN was IS NULL THEN 'insert'
        ELSE 'keep'
    END AS action,
    changed_figures, was[1] AS old_points_average, now[1] AS new_points_average
FROM compared
